-- uses: bronze
SELECT feed, make_timestamp(epoch_us(landed_at))::DATE AS landing_date, count(*) AS document_count,
       sum(deliveries - 1)::BIGINT AS redelivered_rows,
       count(*) FILTER (extracted_at IS NULL) AS unreadable_count,
       count(*) FILTER (landed_at > extracted_at + INTERVAL 1 HOUR) AS late_count
FROM bronze
JOIN (SELECT doc_id, count(*) AS deliveries FROM raw_documents GROUP BY ALL) USING (doc_id)
GROUP BY ALL
