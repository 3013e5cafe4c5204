-- uses: current_generation
SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id ORDER BY mwh DESC, technology) - 1
           AS technology_rank,
       technology, mwh::DOUBLE / 1000 AS generation_gwh
FROM (
    SELECT zone_id, technology, coalesce(sum(generation_mwh::DECIMAL(18, 6)), 0) AS mwh
    FROM current_generation GROUP BY ALL
)
QUALIFY technology_rank < 7
