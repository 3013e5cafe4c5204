-- The latest weather reading of each zone, city and date.
SELECT * EXCLUDE (reading_id) FROM weather_history
WHERE local_date IS NOT NULL AND city IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, city, local_date ORDER BY extracted_at DESC, reading_id DESC) = 1
