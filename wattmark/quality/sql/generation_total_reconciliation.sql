-- uses: current_generation
WITH grand_totals AS (
    SELECT DISTINCT ON (zone_id, local_date)
           zone_id, local_date, generation_mwh::DECIMAL(18, 6) AS reported
    FROM generation_history WHERE renewable_class = 'total' AND local_date IS NOT NULL
    ORDER BY extracted_at DESC, reading_id DESC
), compared AS (
    SELECT zone_id, local_date, reported,
           coalesce(sum(generation_mwh::DECIMAL(18, 6)), 0) AS summed,
           count(technology) AS technology_count
    FROM grand_totals LEFT JOIN current_generation USING (zone_id, local_date)
    GROUP BY ALL
)
SELECT zone_id, local_date, reported::DOUBLE AS reported_mwh, summed::DOUBLE AS summed_mwh,
       (summed - reported)::DOUBLE AS gap_mwh, technology_count
FROM compared WHERE abs(summed - reported) > 0.5 AND 1000 * abs(summed - reported) > abs(reported)
