-- uses: current_entries
SELECT zone_id, series_name AS city, local_date, numbers[1] AS temp_max_c, numbers[2] AS temp_min_c,
       numbers[3] AS temp_mean_c, numbers[4] AS precip_mm, extracted_at
FROM current_entries WHERE feed = 'weather'
