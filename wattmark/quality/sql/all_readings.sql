-- Every row of the three histories, each with its main measure.
SELECT 'demand' AS feed, zone_id, '' AS series_name, local_date, demand_mwh AS measure,
       extracted_at, reading_id
FROM demand_history
UNION ALL
SELECT 'generation', zone_id, technology, local_date, generation_mwh, extracted_at, reading_id
FROM generation_history
UNION ALL
SELECT 'weather', zone_id, city, local_date, temp_mean_c, extracted_at, reading_id
FROM weather_history
