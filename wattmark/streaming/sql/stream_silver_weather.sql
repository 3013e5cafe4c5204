-- uses: current_weather, silver_weather
SELECT DISTINCT ON (zone_id, city, local_date) * EXCLUDE (from_document)
FROM (
    SELECT *, false AS from_document FROM current_weather
    UNION ALL
    SELECT *, true FROM silver_weather
)
ORDER BY extracted_at DESC, from_document DESC
