-- uses: metered_days
SELECT d.zone_id, d.month_start, count(*) AS pair_count, sum(d.demand_mwh) AS demand_mwh,
       sum(p.demand_mwh) AS prior_demand_mwh,
       100 * sum(d.demand_mwh) / sum(p.demand_mwh) AS demand_index,
       avg(d.temp_mean_c) FILTER (p.temp_mean_c IS NOT NULL) AS mean_temp_c,
       avg(p.temp_mean_c) FILTER (d.temp_mean_c IS NOT NULL) AS prior_mean_temp_c
FROM metered_days d
JOIN metered_days p ON p.zone_id = d.zone_id AND p.local_date = d.local_date - 364
GROUP BY d.zone_id, d.month_start
