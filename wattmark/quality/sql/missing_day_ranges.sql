-- uses: current_readings
WITH gaps AS (
    SELECT feed, zone_id, series_name, local_date + 1 AS gap_start,
           lead(local_date) OVER (PARTITION BY feed, zone_id, series_name ORDER BY local_date) - 1
               AS gap_end
    FROM current_readings WHERE measure IS NOT NULL
    QUALIFY gap_start <= gap_end
)
SELECT feed, zone_id, series_name, gap_start, gap_end, gap_end - gap_start + 1 AS day_count,
       count(*) FILTER (local_date BETWEEN gap_start AND gap_end) AS null_days
FROM gaps JOIN current_readings USING (feed, zone_id, series_name)
GROUP BY ALL
