-- uses: gold_daily_fact, gold_calendar
SELECT zone_id, min(local_date) AS first_date, max(local_date) AS last_date, count(*) AS day_count,
       avg(demand_mwh) / 1000 AS mean_demand_gwh,
       100 * coalesce(sum(renewable_mwh), 0) / nullif(sum(total_mwh::DECIMAL(18, 6)), 0)
           AS renewable_pct,
       avg(temp_mean_c) AS mean_temp_c, max(demand_mwh) / 1000 AS peak_demand_gwh,
       first(local_date ORDER BY demand_mwh DESC, local_date) FILTER (demand_mwh IS NOT NULL)
           AS peak_date,
       first(day_name ORDER BY demand_mwh DESC, local_date) FILTER (demand_mwh IS NOT NULL)
           AS peak_day_name
FROM gold_daily_fact JOIN gold_calendar USING (local_date)
GROUP BY zone_id
