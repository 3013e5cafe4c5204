-- uses: gold_calendar, gold_technology, gold_daily_fact, gold_generation_fact
SELECT 'dim_calendar' AS table_name, count(*) AS row_count, 0::BIGINT AS null_cells
FROM gold_calendar
UNION ALL
SELECT 'dim_technology', count(*), count(*) - count(renewable_class) FROM gold_technology
UNION ALL
SELECT 'fact_daily', count(*),
       8 * count(*) - count(demand_mwh) - count(temp_mean_c) - count(temp_max_c) - count(temp_min_c)
           - count(precip_mean_mm) - count(renewable_mwh) - count(total_mwh) - count(renewable_pct)
FROM gold_daily_fact
UNION ALL
SELECT 'fact_generation', count(*), 2 * count(*) - count(generation_mwh) - count(mix_share)
FROM gold_generation_fact
