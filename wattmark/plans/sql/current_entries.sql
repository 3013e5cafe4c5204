-- The latest entry of each key.
-- uses: entries
SELECT * FROM entries WHERE is_loadable
QUALIFY row_number() OVER (
    PARTITION BY feed, zone_id, series_name, local_date
    ORDER BY extracted_at DESC, doc_id DESC, series_index DESC, value_index DESC) = 1
