-- uses: current_generation
WITH totals AS (
    SELECT request_id, technology, coalesce(sum(generation_mwh::DECIMAL(18, 6)), 0) AS mwh
    FROM (SELECT DISTINCT * FROM report_requests) JOIN current_generation USING (zone_id)
    WHERE local_date BETWEEN coalesce(period_start, local_date) AND coalesce(period_end, local_date)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY mwh DESC, technology) - 1
           AS technology_rank,
       technology, mwh::DOUBLE / 1000 AS generation_gwh
FROM totals QUALIFY technology_rank < 7
