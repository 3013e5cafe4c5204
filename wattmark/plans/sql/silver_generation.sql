-- uses: current_entries
SELECT zone_id, local_date, series_name AS technology, series_class AS renewable_class,
       numbers[1] AS generation_mwh, numbers[2] AS mix_share, extracted_at
FROM current_entries WHERE feed = 'generation'
