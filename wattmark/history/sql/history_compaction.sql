WITH extractions AS (
    SELECT zone_id, local_date, technology, extracted_at, count(*) AS row_count,
           arg_max((renewable_class, generation_mwh, mix_share), reading_id) AS state
    FROM generation_history
    WHERE local_date IS NOT NULL AND NOT contains(lower(technology), 'total')
    GROUP BY ALL
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
                  PARTITION BY zone_id, local_date, technology ORDER BY extracted_at) AS is_kept
    FROM extractions
)
SELECT zone_id, date_trunc('month', local_date)::DATE AS month_start,
       sum(row_count)::BIGINT AS input_rows, count(*) FILTER (is_kept) AS kept_rows,
       count(DISTINCT (local_date, technology)) AS key_count
FROM flagged GROUP BY ALL
