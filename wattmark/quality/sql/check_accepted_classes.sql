-- uses: current_generation
SELECT zone_id, renewable_class, count(*) AS row_count,
       count(DISTINCT technology) AS technology_count, min(local_date) AS first_date,
       max(local_date) AS last_date, sum(generation_mwh::DECIMAL(18, 6))::DOUBLE AS generation_mwh
FROM current_generation WHERE renewable_class NOT IN ('Renovable', 'No-Renovable')
GROUP BY ALL
