WITH extractions AS (
    SELECT DISTINCT ON (zone_id, local_date, extracted_at) * FROM demand_history
    WHERE local_date IS NOT NULL ORDER BY reading_id DESC
), flagged AS (
    SELECT *, row_number() OVER day = 1 OR demand_mwh IS DISTINCT FROM lag(demand_mwh) OVER day
                  AS is_new
    FROM extractions WINDOW day AS (PARTITION BY zone_id, local_date ORDER BY extracted_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY zone_id, local_date ORDER BY extracted_at)
                  AS revision_number
    FROM flagged
), runs AS (
    SELECT zone_id, local_date, revision_number, demand_mwh, min(extracted_at) AS valid_from,
           count(*) AS extraction_count
    FROM numbered GROUP BY ALL
)
SELECT zone_id, local_date, revision_number, demand_mwh, valid_from,
       lead(valid_from) OVER day AS valid_to, extraction_count,
       (demand_mwh - lag(demand_mwh) OVER day)::DECIMAL(18, 6)::DOUBLE AS change_mwh
FROM runs WINDOW day AS (PARTITION BY zone_id, local_date ORDER BY revision_number)
