-- uses: area_weather, current_generation
WITH variables AS (
    SELECT zone_id, local_date, unnest(['temperature', 'rain']) AS weather_variable,
           unnest([temp_mean_c, precip_mean_mm]) AS reading
    FROM area_weather
), lagged AS (
    SELECT *, unnest([0, 1, 3, 7]) AS lag_days FROM variables WHERE reading IS NOT NULL
)
SELECT g.zone_id, technology, weather_variable, lag_days::BIGINT AS lag_days,
       count(*) AS pair_count,
       CASE WHEN count(DISTINCT reading) > 1 AND count(DISTINCT generation_mwh) > 1
            THEN corr(reading, generation_mwh) END AS correlation
FROM current_generation g
JOIN lagged w ON w.zone_id = g.zone_id AND w.local_date + lag_days = g.local_date
WHERE generation_mwh IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30
