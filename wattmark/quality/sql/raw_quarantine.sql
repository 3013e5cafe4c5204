-- uses: bronze, entries
WITH problems AS (
    SELECT doc_id, zone_id, feed,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN extracted_at IS NULL THEN 'bad_extracted_at' ELSE 'no_entries' END AS reason
    FROM bronze ANTI JOIN entries USING (doc_id)
    UNION ALL
    SELECT doc_id, zone_id, feed, 'bad_date' FROM entries WHERE local_date IS NULL
    UNION ALL
    SELECT doc_id, zone_id, feed, 'no_name' FROM entries WHERE series_name IS NULL
    UNION ALL
    SELECT doc_id, zone_id, feed, 'bad_number' FROM entries
    WHERE len([item FOR item IN raw IF json_type(item) <> 'NULL']) > list_count(numbers)
)
SELECT doc_id, reason, zone_id, feed, count(*) AS problem_count FROM problems GROUP BY ALL
