-- The latest demand reading of each zone and date.
SELECT * EXCLUDE (reading_id) FROM demand_history
WHERE local_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, local_date ORDER BY extracted_at DESC, reading_id DESC) = 1
