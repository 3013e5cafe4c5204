-- uses: bronze, entries
SELECT doc_id, zone_id, feed, month_label, if(is_object, 'bad_extracted_at', 'bad_json') AS reason,
       NULL::BIGINT AS list_index, NULL::BIGINT AS entry_index, NULL AS series_name,
       NULL::DATE AS local_date
FROM bronze WHERE extracted_at IS NULL AND feed IN ('demand', 'generation', 'weather')
UNION ALL
SELECT doc_id, zone_id, feed, month_label, if(local_date IS NULL, 'bad_date', 'no_name'),
       series_index - 1, value_index - 1, series_name, local_date
FROM entries JOIN (SELECT doc_id, month_label FROM bronze) USING (doc_id)
WHERE series_name IS NULL
   OR (local_date IS NULL AND NOT (feed = 'generation' AND contains(lower(series_name), 'total')))
