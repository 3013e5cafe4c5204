-- uses: gold_daily_fact
SELECT *, 100 * renewable_mwh / nullif(total_mwh, 0) AS renewable_pct
FROM (
    SELECT zone_id, date_trunc('month', local_date)::DATE AS month_start,
           sum(renewable_mwh::DECIMAL(18, 6))::DOUBLE AS renewable_mwh,
           sum(total_mwh::DECIMAL(18, 6))::DOUBLE AS total_mwh
    FROM gold_daily_fact GROUP BY ALL
)
