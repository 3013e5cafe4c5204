-- uses: gold_daily_fact, gold_calendar
SELECT CASE grouping(market, year_number, quarter_number)
           WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'market' ELSE 'all'
       END AS rollup_level,
       market, year_number, quarter_number, count(DISTINCT zone_id) AS zone_count,
       count(*) AS day_count, sum(demand_mwh::DECIMAL(18, 6))::DOUBLE / 1000 AS demand_gwh,
       100 * sum(renewable_mwh) / nullif(sum(total_mwh::DECIMAL(18, 6)), 0) AS renewable_pct
FROM (
    SELECT * REPLACE (coalesce(market, '(unknown)') AS market)
    FROM gold_daily_fact JOIN gold_calendar USING (local_date) LEFT JOIN zones USING (zone_id)
)
GROUP BY ROLLUP (market, year_number, quarter_number) HAVING count(*) > 0
