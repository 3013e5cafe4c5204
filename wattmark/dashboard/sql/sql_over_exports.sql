-- uses: current_generation, gold_calendar
SELECT technology, season, count(DISTINCT zone_id) AS zone_count,
       sum(generation_mwh::DECIMAL(18, 6))::DOUBLE / 1000 AS generation_gwh
FROM current_generation JOIN gold_calendar USING (local_date)
WHERE NOT is_weekend GROUP BY ALL
