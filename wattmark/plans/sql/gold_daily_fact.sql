-- uses: demand = current_demand, area_weather, generation_totals
WITH energy AS (
    SELECT *, (renewable_mwh * 1e6)::HUGEINT AS part, (total_mwh * 1e6)::HUGEINT AS whole
    FROM generation_totals
)
SELECT zone_id, local_date, demand_mwh, temp_mean_c, temp_max_c, temp_min_c, precip_mean_mm,
       if(temp_mean_c < 18, 18 - temp_mean_c::DECIMAL(18, 2), 0)::DOUBLE AS heating_degree_days,
       if(temp_mean_c > 18, temp_mean_c::DECIMAL(18, 2) - 18, 0)::DOUBLE AS cooling_degree_days,
       renewable_mwh, total_mwh,
       CASE WHEN whole <> 0 THEN
           sign(part * whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 100
       END AS renewable_pct
FROM demand
LEFT JOIN area_weather USING (zone_id, local_date)
LEFT JOIN energy USING (zone_id, local_date)
