-- uses: current_generation
SELECT zone_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS key_count,
       sum(if(renewable_class = 'Renovable', generation_mwh, NULL)::DECIMAL(18, 6))::DOUBLE
           AS renewable_mwh,
       sum(generation_mwh::DECIMAL(18, 6))::DOUBLE AS total_mwh,
       100 * renewable_mwh / nullif(total_mwh, 0) AS renewable_pct
FROM current_generation GROUP BY zone_id, month_start
