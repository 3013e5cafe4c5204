-- uses: all_readings
WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY feed, zone_id, series_name, local_date
                                 ORDER BY extracted_at DESC, reading_id DESC) = 1
              AND local_date IS NOT NULL AND series_name IS NOT NULL
              AND NOT (feed = 'generation' AND contains(lower(series_name), 'total')) AS is_current
    FROM (SELECT DISTINCT * FROM all_readings)
), broken AS (
    SELECT *, 'date_not_null' AS rule_name, NULL::DOUBLE AS bad_value FROM readings
    WHERE local_date IS NULL
    UNION ALL
    SELECT *, 'name_not_null', NULL FROM readings WHERE series_name IS NULL
    UNION ALL
    SELECT *, 'mwh_not_null', NULL FROM readings WHERE feed = 'demand' AND measure IS NULL
    UNION ALL
    SELECT *, 'mwh_positive', measure FROM readings WHERE feed = 'demand' AND measure <= 0
    UNION ALL
    SELECT *, 'mean_in_range', measure FROM readings
    WHERE feed = 'weather' AND measure NOT BETWEEN -20 AND 50
)
SELECT feed, reading_id, rule_name, zone_id, local_date, bad_value, is_current FROM broken
