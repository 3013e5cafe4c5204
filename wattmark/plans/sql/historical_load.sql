-- uses: demand = silver_demand, generation = silver_generation, weather = silver_weather
-- uses: gold_daily_fact, zone_release_gate
SELECT * FROM gold_daily_fact
WHERE zone_id IN (SELECT zone_id FROM zone_release_gate WHERE may_publish)
