-- The current rows of all feeds, each with its main measure.
-- uses: current_demand, current_generation, current_weather
SELECT 'demand' AS feed, zone_id, '' AS series_name, local_date, demand_mwh AS measure, extracted_at
FROM current_demand
UNION ALL
SELECT 'generation', zone_id, technology, local_date, generation_mwh, extracted_at
FROM current_generation
UNION ALL
SELECT 'weather', zone_id, city, local_date, temp_mean_c, extracted_at FROM current_weather
