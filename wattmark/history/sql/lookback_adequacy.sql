-- uses: all_readings, current_readings
SELECT feed, make_timestamp(epoch_us(early.extracted_at))::DATE - local_date AS age_days,
       count(*) AS reading_count,
       count(*) FILTER (early.measure IS DISTINCT FROM latest.measure) AS revised_count,
       100 * sum(abs(early.measure::DECIMAL(18, 6) - latest.measure::DECIMAL(18, 6)))
           / nullif(sum(abs(latest.measure)) FILTER (early.measure IS NOT NULL), 0) AS error_pct
FROM (SELECT DISTINCT * FROM all_readings WHERE feed <> 'weather') early
JOIN current_readings latest USING (feed, zone_id, series_name, local_date)
WHERE early.extracted_at < latest.extracted_at
GROUP BY ALL
