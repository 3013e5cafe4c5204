-- A skipped document is no newer than the watermark, so the watermark after a delivery is simply the
-- latest extraction of any usable entry so far.
-- uses: bronze, entries, current_readings
WITH delivered AS (
    SELECT doc_id, zone_id, feed, extracted_at,
           1 + (landed_at >= '2025-01-15')::BIGINT + (landed_at >= '2025-02-01')::BIGINT
             + (landed_at >= '2025-02-08')::BIGINT AS delivery_number
    FROM bronze WHERE feed IN ('demand', 'generation', 'weather')
), offered AS MATERIALIZED (
    SELECT doc_id, zone_id, feed, series_name, local_date, extracted_at, delivery_number
    FROM entries JOIN (SELECT doc_id, delivery_number FROM delivered) USING (doc_id)
    WHERE is_loadable
    UNION ALL
    SELECT NULL, zone_id, feed, series_name, local_date, extracted_at, 0 FROM current_readings
), latest AS (
    SELECT zone_id, feed, delivery_number, max(extracted_at) AS mark FROM offered GROUP BY ALL
), judged AS (
    SELECT d.*, max(mark) FILTER (l.delivery_number < d.delivery_number) AS mark_before,
           max(mark) FILTER (l.delivery_number <= d.delivery_number) AS watermark
    FROM delivered d LEFT JOIN latest l USING (zone_id, feed) GROUP BY ALL
), written AS (
    SELECT zone_id, feed, delivery_number,
           delivery_number = min(delivery_number) OVER (
               PARTITION BY zone_id, feed, series_name, local_date) AS is_inserted
    FROM (
        SELECT DISTINCT zone_id, feed, series_name, local_date, delivery_number FROM offered
        WHERE doc_id IS NULL
           OR doc_id IN (SELECT doc_id FROM judged WHERE coalesce(extracted_at > mark_before, true))
    )
), row_counts AS (
    SELECT delivery_number, zone_id, feed, count(*) FILTER (is_inserted) AS inserted,
           count(*) FILTER (NOT is_inserted) AS replaced
    FROM written GROUP BY ALL
)
SELECT delivery_number, zone_id, feed,
       count(extracted_at) FILTER (coalesce(extracted_at > mark_before, true)) AS new_documents,
       count(*) FILTER (extracted_at <= mark_before) AS skipped_documents,
       count(*) FILTER (extracted_at IS NULL) AS unreadable_documents,
       coalesce(max(inserted), 0) AS inserted_rows, coalesce(max(replaced), 0) AS replaced_rows,
       max(watermark) AS watermark
FROM judged LEFT JOIN row_counts USING (delivery_number, zone_id, feed)
GROUP BY ALL
