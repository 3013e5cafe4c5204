-- The latest generation reading of each zone, date and technology, without subtotals.
SELECT * EXCLUDE (reading_id) FROM generation_history
WHERE local_date IS NOT NULL AND NOT contains(lower(technology), 'total')
QUALIFY row_number() OVER (
    PARTITION BY zone_id, local_date, technology ORDER BY extracted_at DESC, reading_id DESC) = 1
