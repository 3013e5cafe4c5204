-- uses: current_weather
SELECT zone_id, city, local_date, temp_mean_c, middle::DOUBLE AS zone_median_c,
       (temp_mean_c::DECIMAL(18, 7) - middle)::DOUBLE AS deviation_c, city_count
FROM (
    SELECT *, (median(temp_mean_c) OVER day)::DECIMAL(18, 7) AS middle,
           count(*) OVER day AS city_count
    FROM current_weather WHERE temp_mean_c IS NOT NULL
    WINDOW day AS (PARTITION BY zone_id, local_date)
)
WHERE city_count >= 3 AND abs(deviation_c) > 8
