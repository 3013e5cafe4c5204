SELECT run_id, zone_id, date_trunc('month', window_end - 7)::DATE AS window_start, window_end,
       window_end - window_start + 1 AS day_count,
       date_diff('month', window_start, window_end) + 1 AS month_count
FROM (
    SELECT *, make_timestamp(epoch_us(coalesce(logical_at, started_at)))::DATE - 1 AS window_end
    FROM extract_runs WHERE run_kind <> 'backfill'
)
