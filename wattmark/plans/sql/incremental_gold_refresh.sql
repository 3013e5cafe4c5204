-- uses: demand = silver_demand_upsert, generation = silver_generation_upsert
-- uses: weather = silver_weather_upsert, gold_daily_fact, zone_release_gate
-- uses: current_demand, current_generation, current_weather
WITH blocked_before AS (
    SELECT zone_id FROM current_demand WHERE coalesce(demand_mwh, 0) <= 0
    UNION SELECT zone_id FROM current_weather WHERE temp_mean_c NOT BETWEEN -20 AND 50
    UNION SELECT zone_id FROM current_generation
          GROUP BY zone_id, technology HAVING count(DISTINCT [renewable_class]) > 1
), days AS (
    SELECT zone_id, local_date, true AS is_daily, demand_mwh, heating_degree_days,
           cooling_degree_days, renewable_mwh
    FROM gold_daily_fact
    UNION ALL BY NAME
    SELECT zone_id, local_date, false AS is_daily, generation_mwh, change_kind FROM generation
    UNION ALL BY NAME SELECT zone_id, local_date, change_kind FROM demand
    UNION ALL BY NAME SELECT zone_id, local_date, change_kind FROM weather
), judged AS (
    SELECT days.*, may_publish, zone_id IN (FROM blocked_before) AS was_blocked
    FROM days JOIN zone_release_gate USING (zone_id)
)
SELECT zone_id, date_trunc('month', local_date)::DATE AS month_start,
       CASE WHEN NOT bool_or(may_publish) THEN 'withdrawn' WHEN bool_or(was_blocked) THEN 'released'
            WHEN bool_or(change_kind <> 'kept') THEN 'rebuilt' ELSE 'kept' END AS refresh_kind,
       count(*) FILTER (may_publish AND is_daily) AS daily_rows,
       count(*) FILTER (may_publish AND NOT is_daily) AS generation_rows,
       sum(COLUMNS('_mwh|_degree_days')) FILTER (may_publish)
FROM judged WHERE may_publish OR NOT was_blocked
GROUP BY zone_id, month_start HAVING count(is_daily) > 0
