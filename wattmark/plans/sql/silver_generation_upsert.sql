-- uses: current_generation, silver_generation
WITH batch AS (
    SELECT * FROM silver_generation s
    WHERE extracted_at > ALL (SELECT max(extracted_at) FROM current_generation c
                              WHERE c.zone_id = s.zone_id GROUP BY c.zone_id)
)
SELECT *, 'kept' AS change_kind
FROM current_generation ANTI JOIN batch USING (zone_id, local_date, technology)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN current_generation USING (zone_id, local_date, technology)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN current_generation USING (zone_id, local_date, technology)
