-- uses: area_weather
WITH months AS (
    SELECT zone_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS day_count,
           sum(if(excess < 0, -excess, 0)) AS cold, sum(if(excess > 0, excess, 0)) AS heat
    FROM (SELECT *, temp_mean_c::DECIMAL(18, 2) - 18 AS excess FROM area_weather)
    WHERE excess IS NOT NULL GROUP BY ALL
)
SELECT zone_id, month_start, day_count, cold::DOUBLE AS heating_degree_days,
       heat::DOUBLE AS cooling_degree_days, (sum(cold) OVER so_far)::DOUBLE AS heating_year_to_date,
       (sum(heat) OVER so_far)::DOUBLE AS cooling_year_to_date
FROM months WINDOW so_far AS (PARTITION BY zone_id, year(month_start) ORDER BY month_start)
