WITH extractions AS (
    SELECT DISTINCT ON (zone_id, city, local_date, extracted_at) * FROM weather_history
    WHERE city IS NOT NULL AND local_date IS NOT NULL ORDER BY reading_id DESC
), city_days AS (
    SELECT zone_id, arg_min(temp_mean_c IS NULL, extracted_at) AS is_late,
           min(make_timestamp(epoch_us(extracted_at))::DATE - local_date)
               FILTER (temp_mean_c IS NOT NULL) AS lag_days
    FROM extractions GROUP BY zone_id, city, local_date
)
SELECT zone_id, count(*) AS city_days, count(*) FILTER (is_late) AS late_days,
       count(lag_days) FILTER (is_late) AS healed_days,
       avg(lag_days) FILTER (is_late) AS mean_lag_days,
       max(lag_days) FILTER (is_late) AS max_lag_days
FROM city_days GROUP BY ALL
