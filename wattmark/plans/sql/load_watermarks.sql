-- uses: bronze, current_readings
WITH stored AS (
    SELECT zone_id, feed, min(local_date) AS first_date, max(local_date) AS last_date,
           max(extracted_at) AS watermark
    FROM current_readings GROUP BY ALL
)
SELECT zone_id, feed, first_date, last_date, watermark,
       count(extracted_at) FILTER (watermark IS NULL OR extracted_at > watermark) AS new_documents,
       count(*) FILTER (extracted_at <= watermark) AS skipped_documents,
       count(doc_id) FILTER (extracted_at IS NULL) AS unreadable_documents
FROM stored FULL JOIN bronze USING (zone_id, feed)
GROUP BY ALL
