-- The daily fact's days with positive demand, with their market and calendar attributes.
-- uses: gold_daily_fact, gold_calendar
SELECT * REPLACE (coalesce(market, '(unknown)') AS market),
       if(is_weekend, 'Fin de semana', 'Laborable') AS day_type,
       date_trunc('month', local_date)::DATE AS month_start
FROM gold_daily_fact JOIN gold_calendar USING (local_date) LEFT JOIN zones USING (zone_id)
WHERE demand_mwh > 0
