-- uses: current_weather
WITH good AS (
    SELECT zone_id, city, local_date, temp_mean_c FROM current_weather
    WHERE temp_mean_c BETWEEN -20 AND 50
), days AS (
    SELECT zone_id, city,
           unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS day
    FROM good GROUP BY zone_id, city
), placed AS (
    SELECT d.*, a.temp_mean_c AS earlier, b.temp_mean_c AS later, day - a.local_date AS step,
           b.local_date - a.local_date AS steps
    FROM days d
    ASOF JOIN good a ON a.zone_id = d.zone_id AND a.city = d.city AND a.local_date <= day
    ASOF JOIN good b ON b.zone_id = d.zone_id AND b.city = d.city AND b.local_date >= day
)
SELECT zone_id, city, day AS local_date,
       CASE WHEN steps = 0 THEN earlier
            WHEN steps <= 8
                THEN round((earlier + (later - earlier) * step / steps)::DECIMAL(18, 9), 2)::DOUBLE
       END AS temp_mean_c,
       CASE WHEN steps = 0 THEN 'observed' WHEN steps <= 8 THEN 'interpolated' ELSE 'missing' END
           AS fill_kind
FROM placed
