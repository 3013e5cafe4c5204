-- uses: daily_series
SELECT zone_id, local_date, day_name, day_type, temp_mean_c, demand_gwh
FROM daily_series WHERE temp_mean_c IS NOT NULL
