-- uses: current_generation, silver_generation
SELECT DISTINCT ON (zone_id, local_date, technology) * EXCLUDE (from_document)
FROM (
    SELECT *, false AS from_document FROM current_generation
    UNION ALL
    SELECT *, true FROM silver_generation
)
ORDER BY extracted_at DESC, from_document DESC
