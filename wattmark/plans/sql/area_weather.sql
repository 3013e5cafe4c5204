-- Each zone's weather per day. The means are rounded in whole numbers, halves away from zero.
-- uses: weather = current_weather
WITH sums AS (
    SELECT zone_id, local_date, max(temp_max_c) AS temp_max_c, min(temp_min_c) AS temp_min_c,
           sum((temp_mean_c * 1e6)::HUGEINT) AS warmth, count(temp_mean_c) AS thermometers,
           sum((precip_mm * 1e6)::HUGEINT) AS rain, count(precip_mm) AS gauges
    FROM weather GROUP BY ALL
)
SELECT zone_id, local_date,
       sign(warmth) * ((abs(warmth) + 5000 * thermometers) // (10000 * thermometers)) / 100
           AS temp_mean_c,
       temp_max_c, temp_min_c,
       sign(rain) * ((abs(rain) + 5000 * gauges) // (10000 * gauges)) / 100 AS precip_mean_mm
FROM sums
