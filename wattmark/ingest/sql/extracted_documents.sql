-- The documents left after the runs have landed their answers, numbered in order of month.
-- uses: runs = all_runs, request_plan
WITH answered AS (
    SELECT p.run_id, r.zone_id, p.feed, p.chunk_start, p.site_id, a.responded_at,
           CASE WHEN json_valid(a.response_body) THEN a.response_body END AS body
    FROM request_plan p JOIN runs r USING (run_id)
    LEFT JOIN (FROM api_responses WHERE http_status = 200 AND attempt IN (1, 2, 3)) a
        ON a.run_id = p.run_id AND a.feed = p.feed AND a.chunk_start = p.chunk_start
       AND if(a.feed = 'weather', a.site_id, NULL) IS NOT DISTINCT FROM p.site_id
    QUALIFY row_number() OVER (
        PARTITION BY p.run_id, p.feed, p.chunk_start, p.site_id ORDER BY attempt, response_id) = 1
), pieces AS (
    SELECT run_id, answered.zone_id, feed, strftime(chunk_start, '%Y-%m') AS month_label,
           max(responded_at) AS extracted_at, any_value(body) AS single_body,
           list(json_merge_patch(body, json_object('ciudad', city)) ORDER BY site_id) AS bodies
    FROM answered LEFT JOIN weather_sites USING (site_id)
    GROUP BY ALL HAVING bool_and(coalesce(json_type(body) = 'OBJECT', false))
)
SELECT row_number() OVER (ORDER BY month_label, zone_id, feed, run_id) AS doc_id, zone_id, feed,
       month_label, extracted_at,
       if(feed = 'weather', to_json(bodies), single_body::JSON) AS payload
FROM pieces
QUALIFY row_number() OVER (
    PARTITION BY zone_id, feed, month_label ORDER BY extracted_at DESC, run_id DESC) = 1
