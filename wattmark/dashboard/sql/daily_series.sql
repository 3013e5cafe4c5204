-- uses: gold_daily_fact, gold_calendar
SELECT zone_id, local_date, demand_mwh / 1000 AS demand_gwh, temp_mean_c, renewable_mwh, total_mwh,
       day_name, season, if(is_weekend, 'Fin de semana', 'Laborable') AS day_type
FROM gold_daily_fact JOIN gold_calendar USING (local_date)
WHERE local_date BETWEEN DATE '2023-03-15' AND DATE '2024-10-17'
ORDER BY zone_id, local_date
