-- uses: metered_days
SELECT zone_id, local_date, year_number, residual::DOUBLE AS residual_mwh,
       row_number() OVER (PARTITION BY zone_id, year_number ORDER BY residual DESC, local_date)
           AS duration_rank,
       100 * duration_rank / count(*) OVER (PARTITION BY zone_id, year_number) AS exceedance_pct
FROM (
    SELECT *, demand_mwh::DECIMAL(18, 6) - coalesce(renewable_mwh, 0)::DECIMAL(18, 6) AS residual
    FROM metered_days WHERE total_mwh IS NOT NULL
)
