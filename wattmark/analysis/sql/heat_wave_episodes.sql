-- uses: area_weather, metered_days
WITH thresholds AS (
    SELECT zone_id, list(temp_max_c ORDER BY temp_max_c)[(95 * count(*) + 99) // 100] AS threshold_c
    FROM area_weather WHERE temp_max_c IS NOT NULL GROUP BY zone_id
), hot AS (
    SELECT zone_id, local_date, temp_max_c AS high, threshold_c,
           local_date - (row_number() OVER (PARTITION BY zone_id ORDER BY local_date))::INT AS run
    FROM area_weather JOIN thresholds USING (zone_id) WHERE temp_max_c >= threshold_c
), usual AS (
    SELECT zone_id, avg(demand_mwh) AS zone_mean FROM metered_days GROUP BY ALL
)
SELECT zone_id, min(local_date) AS start_date, max(local_date) AS end_date, count(*) AS day_count,
       threshold_c, max(high) AS peak_temp_c, avg(demand_mwh) AS mean_demand_mwh,
       100 * avg(demand_mwh) / zone_mean AS demand_index
FROM hot LEFT JOIN metered_days USING (zone_id, local_date) LEFT JOIN usual USING (zone_id)
GROUP BY zone_id, run, threshold_c, zone_mean HAVING count(*) >= 3
