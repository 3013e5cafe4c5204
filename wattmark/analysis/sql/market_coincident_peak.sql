-- uses: metered_days
WITH peaks AS (
    SELECT DISTINCT ON (market, year_number)
           market, year_number, local_date AS market_peak_date, mwh::DOUBLE AS market_peak_mwh
    FROM (
        SELECT market, year_number, local_date, sum(demand_mwh::DECIMAL(18, 6)) AS mwh
        FROM metered_days GROUP BY ALL
    )
    ORDER BY mwh DESC, local_date
)
SELECT zone_id, year_number, market, market_peak_date, market_peak_mwh,
       max(demand_mwh) FILTER (local_date = market_peak_date) AS demand_at_peak_mwh,
       first(local_date ORDER BY demand_mwh DESC, local_date) AS own_peak_date,
       max(demand_mwh) AS own_peak_mwh, demand_at_peak_mwh / own_peak_mwh AS coincidence_factor
FROM metered_days JOIN peaks USING (market, year_number)
GROUP BY zone_id, year_number, market, market_peak_date, market_peak_mwh
