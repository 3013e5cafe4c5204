-- uses: current_readings
WITH orphans AS (
    SELECT *, 'zone_known' AS rule_name FROM current_readings ANTI JOIN zones USING (zone_id)
    UNION ALL
    SELECT *, 'city_known' FROM current_readings r
    ANTI JOIN weather_sites s ON s.zone_id = r.zone_id AND s.city = r.series_name
    WHERE feed = 'weather'
    UNION ALL
    SELECT *, 'date_has_demand' FROM current_readings
    ANTI JOIN demand_history USING (zone_id, local_date)
)
SELECT feed, rule_name, zone_id, count(*) AS orphan_rows,
       count(DISTINCT local_date) AS orphan_dates, min(local_date) AS first_date,
       max(local_date) AS last_date
FROM orphans GROUP BY ALL
