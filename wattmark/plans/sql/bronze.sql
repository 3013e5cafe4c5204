-- Each document once. Its extracted_at is null unless it is readable.
WITH parsed AS (
    SELECT DISTINCT doc_id, zone_id, feed, month_label, landed_at,
           CASE WHEN json_valid(envelope) THEN envelope END AS content
    FROM raw_documents
)
SELECT * EXCLUDE (content),
       coalesce(json_type(content) = 'OBJECT', false) AS is_object,
       CASE WHEN regexp_full_match(json_extract_string(content, '$.extracted_at'),
                                   '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(json_extract_string(content, '$.extracted_at') AS TIMESTAMPTZ)
       END AS extracted_at,
       json_extract(content, '$.payload') AS payload
FROM parsed
