-- Degree-days and the share follow from the other measures, so only those are compared.
-- uses: demand = silver_demand_upsert, generation = silver_generation_upsert
-- uses: weather = silver_weather_upsert, gold_daily_fact, daily_fact_before_load
SELECT n.*, if(o.zone_id IS NULL, 'inserted', 'updated') AS change_kind
FROM gold_daily_fact n
LEFT JOIN daily_fact_before_load o ON (o.zone_id, o.local_date) = (n.zone_id, n.local_date)
WHERE o.zone_id IS NULL OR list_bool_or([
    coalesce(abs(pair[1] - pair[2]) > 1e-6, pair[1] IS DISTINCT FROM pair[2])
    FOR pair IN [[o.demand_mwh, n.demand_mwh], [o.temp_mean_c, n.temp_mean_c],
                 [o.temp_max_c, n.temp_max_c], [o.temp_min_c, n.temp_min_c],
                 [o.precip_mean_mm, n.precip_mean_mm], [o.renewable_mwh, n.renewable_mwh],
                 [o.total_mwh, n.total_mwh]]])
