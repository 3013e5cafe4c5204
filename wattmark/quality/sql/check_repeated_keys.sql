-- uses: all_readings
SELECT feed, zone_id, series_name, local_date, count(*) AS row_count,
       count(DISTINCT reading_id) AS reading_count,
       count(DISTINCT extracted_at) AS extraction_count,
       count(DISTINCT reading_id) FILTER (extracted_at = latest) > 1 AS tied_at_latest
FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY feed, zone_id, series_name, local_date) AS latest
    FROM all_readings WHERE feed <> 'demand' OR local_date IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1
