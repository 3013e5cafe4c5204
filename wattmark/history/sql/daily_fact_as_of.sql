-- uses: demand = demand_as_of, generation = generation_as_of, weather = weather_as_of
-- uses: gold_daily_fact, current_demand
SELECT past.*, past.demand_mwh IS DISTINCT FROM latest.demand_mwh AS demand_revised_since
FROM gold_daily_fact past JOIN current_demand latest USING (zone_id, local_date)
