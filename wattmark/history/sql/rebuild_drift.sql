-- uses: bronze, entries, current_entries
WITH survivors AS (
    SELECT arg_max(doc_id, (landed_at, doc_id)) AS doc_id FROM bronze
    WHERE extracted_at IS NOT NULL GROUP BY zone_id, feed, month_label
), rebuilt AS (
    SELECT DISTINCT ON (feed, zone_id, series_name, local_date) *
    FROM entries SEMI JOIN survivors USING (doc_id) WHERE is_loadable
    ORDER BY extracted_at DESC, doc_id DESC, series_index DESC, value_index DESC
)
SELECT feed, zone_id, series_name, local_date,
       if(rebuilt.doc_id IS NULL, 'lost', 'changed') AS drift_kind,
       loaded.measure AS loaded_value, rebuilt.measure AS rebuilt_value
FROM current_entries loaded LEFT JOIN rebuilt USING (feed, zone_id, series_name, local_date)
WHERE rebuilt.doc_id IS NULL OR loaded.measure IS DISTINCT FROM rebuilt.measure
