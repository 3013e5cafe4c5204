-- uses: current_weather, silver_weather
WITH batch AS (
    SELECT * FROM silver_weather s
    WHERE extracted_at > ALL (SELECT max(extracted_at) FROM current_weather c
                              WHERE c.zone_id = s.zone_id GROUP BY c.zone_id)
)
SELECT *, 'kept' AS change_kind
FROM current_weather ANTI JOIN batch USING (zone_id, city, local_date)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN current_weather USING (zone_id, city, local_date)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN current_weather USING (zone_id, city, local_date)
