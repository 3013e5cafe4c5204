-- uses: bronze = extracted_documents, entries
SELECT b.zone_id, b.feed, month_label, b.extracted_at, count(value_index) AS entry_count
FROM bronze b LEFT JOIN entries USING (doc_id)
WHERE b.feed <> 'weather'
GROUP BY ALL
