SELECT run_id, strftime(day, '%Y-%m') AS month_label, min(day)::DATE AS chunk_start,
       max(day)::DATE AS chunk_end, count(*) AS day_count
FROM (
    SELECT run_id, unnest(generate_series(range_start, range_end, INTERVAL 1 DAY)) AS day
    FROM extract_runs WHERE run_kind = 'backfill'
)
GROUP BY ALL
