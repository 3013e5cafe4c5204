-- uses: metered_days
SELECT zone_id, 2 * floor(temp_mean_c / 2)::BIGINT AS band_low_c,
       count(*) FILTER (NOT is_weekend) AS workday_count,
       avg(demand_mwh) FILTER (NOT is_weekend) AS workday_mean_mwh,
       count(*) FILTER (is_weekend) AS weekend_count,
       avg(demand_mwh) FILTER (is_weekend) AS weekend_mean_mwh,
       weekend_mean_mwh / workday_mean_mwh AS weekend_ratio
FROM metered_days WHERE temp_mean_c IS NOT NULL GROUP BY zone_id, band_low_c
