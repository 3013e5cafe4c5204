-- uses: metered_days
SELECT zone_id, season, iso_weekday, count(*) AS day_count, avg(demand_mwh) AS mean_demand_mwh,
       median(demand_mwh) AS median_demand_mwh,
       100 * avg(demand_mwh) / any_value(zone_mean) AS demand_index
FROM (SELECT *, avg(demand_mwh) OVER (PARTITION BY zone_id) AS zone_mean FROM metered_days)
GROUP BY ALL
