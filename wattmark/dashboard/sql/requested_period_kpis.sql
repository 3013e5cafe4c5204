-- uses: gold_daily_fact
SELECT request_id, r.zone_id, count(local_date) AS day_count,
       avg(demand_mwh) / 1000 AS mean_demand_gwh,
       100 * coalesce(sum(renewable_mwh), 0) / nullif(sum(total_mwh::DECIMAL(18, 6)), 0)
           AS renewable_pct,
       avg(temp_mean_c) AS mean_temp_c, max(demand_mwh) / 1000 AS peak_demand_gwh,
       first(local_date ORDER BY demand_mwh DESC, local_date) FILTER (demand_mwh IS NOT NULL)
           AS peak_date
FROM (SELECT DISTINCT * FROM report_requests) r
LEFT JOIN gold_daily_fact f
    ON f.zone_id = r.zone_id
   AND local_date BETWEEN coalesce(period_start, DATE '-infinity')
                      AND coalesce(period_end, DATE 'infinity')
GROUP BY request_id, r.zone_id
