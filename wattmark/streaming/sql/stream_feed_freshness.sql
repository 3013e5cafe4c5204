-- uses: bronze, entries
WITH seen AS (
    SELECT zone_id, feed, max(extracted_at) AS last_extracted_at FROM bronze GROUP BY ALL
), usable AS (
    SELECT zone_id, feed, max(local_date) AS data_until FROM entries
    WHERE is_loadable AND measure IS NOT NULL GROUP BY ALL
)
SELECT *, max(data_until) OVER (PARTITION BY feed) - data_until AS days_behind,
       days_behind IS NULL OR days_behind > 2 AS is_stale
FROM seen LEFT JOIN usable USING (zone_id, feed)
