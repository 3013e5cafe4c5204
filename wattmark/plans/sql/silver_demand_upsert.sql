-- uses: current_demand, silver_demand
WITH batch AS (
    SELECT * FROM silver_demand s
    WHERE extracted_at > ALL (SELECT max(extracted_at) FROM current_demand c
                              WHERE c.zone_id = s.zone_id GROUP BY c.zone_id)
)
SELECT *, 'kept' AS change_kind
FROM current_demand ANTI JOIN batch USING (zone_id, local_date)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN current_demand USING (zone_id, local_date)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN current_demand USING (zone_id, local_date)
