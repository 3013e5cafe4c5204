-- uses: dashboard_kpis
WITH rounded AS (
    SELECT *, round_even(round(mean_demand_gwh, 9), 0)::BIGINT AS mean_gwh,
           round_even(round(peak_demand_gwh, 9), 0)::BIGINT AS peak_gwh,
           round_even(round(renewable_pct * 10, 9), 0) / 10 AS share,
           round_even(round(mean_temp_c * 10, 9), 0) / 10 AS temperature
    FROM dashboard_kpis
)
SELECT zone_id,
       if(mean_demand_gwh < 0, '-', '') || format('{:t.} GWh', abs(mean_gwh)) AS mean_demand_label,
       if(renewable_pct < 0, '-', '') || format('{:.1f} %', abs(share)) AS renewable_label,
       if(peak_demand_gwh < 0, '-', '') || format('{:t.} GWh', abs(peak_gwh)) AS peak_demand_label,
       peak_day_name || strftime(peak_date, ' %d/%m/%Y') AS peak_day_label,
       if(mean_temp_c < 0, '-', '') || format('{:.1f} °C', abs(temperature)) AS temperature_label,
       strftime(last_date, 'Datos hasta el %d/%m/%Y') AS data_until_label
FROM rounded
