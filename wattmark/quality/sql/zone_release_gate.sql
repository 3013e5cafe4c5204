-- uses: demand = current_demand, generation = current_generation, weather = current_weather
WITH counted AS (
    SELECT z.zone_id,
           (SELECT count(*) FROM demand d
            WHERE d.zone_id = z.zone_id AND coalesce(demand_mwh, 0) <= 0) AS demand_errors,
           (SELECT count(*) FROM weather w
            WHERE w.zone_id = z.zone_id AND temp_mean_c NOT BETWEEN -20 AND 50)
               AS temperature_errors,
           (SELECT count(*) FROM (
                SELECT zone_id FROM generation
                GROUP BY zone_id, technology HAVING count(DISTINCT [renewable_class]) > 1) g
            WHERE g.zone_id = z.zone_id) AS class_conflicts,
           (SELECT count(DISTINCT renewable_class) FROM generation g
            WHERE g.zone_id = z.zone_id AND renewable_class NOT IN ('Renovable', 'No-Renovable'))
               AS class_warnings
    FROM (
        SELECT zone_id FROM demand
        UNION SELECT zone_id FROM generation
        UNION SELECT zone_id FROM weather
    ) z
)
SELECT *, CASE WHEN demand_errors + temperature_errors + class_conflicts > 0 THEN 'error'
               WHEN class_warnings > 0 THEN 'warn' ELSE 'pass' END AS outcome,
       outcome <> 'error' AS may_publish
FROM counted
