-- uses: generation_totals
WITH days AS (
    SELECT zone_id, local_date, (coalesce(renewable_mwh, 0) * 1e6)::HUGEINT AS part,
           (total_mwh * 1e6)::HUGEINT AS whole
    FROM generation_totals WHERE total_mwh > 0
), usual AS (
    SELECT zone_id, sum(part) AS zone_part, sum(whole) AS zone_whole FROM days GROUP BY ALL
), low AS (
    SELECT *,
           local_date - (row_number() OVER (PARTITION BY zone_id ORDER BY local_date))::INT AS run
    FROM days JOIN usual USING (zone_id) WHERE 4 * part * zone_whole < 3 * zone_part * whole
)
SELECT zone_id, min(local_date) AS start_date, max(local_date) AS end_date, count(*) AS day_count,
       100 * sum(part) / sum(whole) AS spell_pct, 100 * zone_part / zone_whole AS usual_pct
FROM low GROUP BY zone_id, run, zone_part, zone_whole HAVING count(*) >= 3
