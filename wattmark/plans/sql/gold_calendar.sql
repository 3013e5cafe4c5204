WITH days AS (
    SELECT min(local_date) + unnest(range(max(local_date) - min(local_date) + 1))::INTEGER
               AS local_date
    FROM demand_history
)
SELECT local_date, year(local_date) AS year_number, quarter(local_date) AS quarter_number,
       month(local_date) AS month_number,
       -- The names of the months, weekdays and seasons.
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month_number] AS month_name,
       isodow(local_date) AS iso_weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][iso_weekday]
           AS day_name,
       dayname(local_date) IN ('Saturday', 'Sunday') AS is_weekend,
       ['Invierno', 'Primavera', 'Verano', 'Otoño'][quarter(local_date + INTERVAL 1 MONTH)]
           AS season
FROM days
