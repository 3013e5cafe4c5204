-- uses: bronze = extracted_documents, entries
WITH listed AS (
    SELECT *, json_extract_string(payload, '$[*].ciudad') AS names
    FROM bronze WHERE feed = 'weather'
), cities AS (
    SELECT doc_id, zone_id, month_label, extracted_at, unnest(names) AS city,
           generate_subscripts(names, 1) AS series_index
    FROM listed
)
SELECT c.zone_id, month_label, series_index - 1 AS list_index, city, c.extracted_at,
       count(value_index) AS entry_count
FROM cities c LEFT JOIN entries USING (doc_id, series_index)
GROUP BY ALL
