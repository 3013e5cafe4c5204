-- uses: current_generation
SELECT zone_id, local_date - (isodow(local_date) - 1)::INTEGER AS week_start, technology,
       sum(generation_mwh::DECIMAL(18, 6))::DOUBLE / 1000 AS generation_gwh, count(*) AS day_count
FROM current_generation GROUP BY ALL
