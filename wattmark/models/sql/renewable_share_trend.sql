-- uses: monthly_renewable_share
SELECT zone_id, count(*) AS pair_count, median(slope) AS points_per_year,
       count(*) FILTER (slope > 1e-6) AS rising_pairs,
       count(*) FILTER (slope < -1e-6) AS falling_pairs
FROM (
    SELECT a.zone_id, (b.renewable_pct - a.renewable_pct)
                          / (year(b.month_start) - year(a.month_start)) AS slope
    FROM monthly_renewable_share a JOIN monthly_renewable_share b
        ON a.zone_id = b.zone_id AND month(a.month_start) = month(b.month_start)
       AND a.month_start < b.month_start
)
WHERE slope IS NOT NULL GROUP BY ALL
