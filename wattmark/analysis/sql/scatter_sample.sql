-- uses: gold_daily_fact
WITH points AS (
    SELECT zone_id, local_date, coalesce(market, '(unknown)') AS market,
           if(isodow(local_date) > 5, 'Fin de semana', 'Laborable') AS day_type, temp_mean_c,
           demand_mwh / 1000 AS demand_gwh
    FROM gold_daily_fact LEFT JOIN zones USING (zone_id)
    WHERE demand_mwh IS NOT NULL AND temp_mean_c IS NOT NULL
)
SELECT *, greatest(count(*) OVER (PARTITION BY market, day_type) / 500, 1) AS sample_weight
FROM points
QUALIFY row_number() OVER (
    PARTITION BY market, day_type ORDER BY md5(zone_id || '|' || local_date)) <= 500
