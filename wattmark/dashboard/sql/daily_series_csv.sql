-- uses: daily_series
SELECT *, avg(demand_gwh) OVER (PARTITION BY zone_id ORDER BY local_date ROWS 6 PRECEDING)
              AS mean_7d_gwh
FROM daily_series
