-- uses: current_demand, silver_demand
SELECT DISTINCT ON (zone_id, local_date) * EXCLUDE (from_document)
FROM (
    SELECT *, false AS from_document FROM current_demand
    UNION ALL
    SELECT *, true FROM silver_demand
)
ORDER BY extracted_at DESC, from_document DESC
