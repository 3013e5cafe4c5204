-- uses: missing_day_ranges
SELECT zone_id, date_trunc('month', day)::DATE AS range_start, last_day(day) AS range_end,
       CASE WHEN bool_and(feed = 'weather') THEN 'weather'
            WHEN bool_or(feed = 'weather') THEN 'all' ELSE 'grid' END AS feeds,
       count(*) AS missing_readings
FROM (
    SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS day
    FROM missing_day_ranges
)
GROUP BY ALL
