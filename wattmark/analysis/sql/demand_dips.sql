-- uses: metered_days
WITH wanted AS (
    SELECT zone_id, local_date, market, demand_mwh,
           local_date + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS neighbour_date
    FROM metered_days
), judged AS (
    SELECT w.zone_id, w.local_date, w.market, w.demand_mwh, median(n.demand_mwh) AS baseline_mwh
    FROM wanted w JOIN metered_days n ON n.zone_id = w.zone_id AND n.local_date = w.neighbour_date
    GROUP BY ALL HAVING count(*) >= 4
)
SELECT *, demand_mwh / baseline_mwh AS demand_ratio,
       count(*) OVER (PARTITION BY market, local_date) AS zones_dipping
FROM judged WHERE 5 * demand_mwh::DECIMAL(24, 7) < 4 * baseline_mwh::DECIMAL(24, 7)
