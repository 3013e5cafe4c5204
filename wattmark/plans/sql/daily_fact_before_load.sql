-- The histories' daily fact under names of its own, for statements that also build a later one.
-- uses: current_demand, current_generation, current_weather
WITH sky AS (
    SELECT zone_id, local_date, max(temp_max_c) AS temp_max_c, min(temp_min_c) AS temp_min_c,
           round(avg(temp_mean_c)::DECIMAL(18, 9), 2)::DOUBLE AS temp_mean_c,
           round(avg(precip_mm)::DECIMAL(18, 9), 2)::DOUBLE AS precip_mean_mm
    FROM current_weather GROUP BY ALL
), energy AS (
    SELECT zone_id, local_date, sum(generation_mwh) AS total_mwh,
           sum(if(renewable_class = 'Renovable', generation_mwh, NULL)) AS renewable_mwh
    FROM current_generation GROUP BY ALL
)
SELECT * FROM current_demand
LEFT JOIN sky USING (zone_id, local_date) LEFT JOIN energy USING (zone_id, local_date)
