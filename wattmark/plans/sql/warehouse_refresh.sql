-- uses: demand = silver_demand_upsert, generation = silver_generation_upsert
-- uses: weather = silver_weather_upsert, gold_daily_fact, zone_release_gate
SELECT * FROM gold_daily_fact
WHERE zone_id IN (SELECT zone_id FROM zone_release_gate WHERE may_publish)
