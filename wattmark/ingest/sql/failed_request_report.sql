-- uses: runs = all_runs, request_plan, extracted_documents
WITH tried AS (
    SELECT p.run_id, p.feed, p.chunk_start, p.site_id, r.zone_id,
           strftime(p.chunk_start, '%Y-%m') AS month_label,
           min({'attempt': attempt, 'id': response_id, 'body': response_body})
               FILTER (http_status = 200 AND attempt IN (1, 2, 3)) AS answer,
           min({'id': response_id, 'status': http_status}) FILTER (attempt = 3) AS third
    FROM request_plan p JOIN runs r USING (run_id)
    LEFT JOIN api_responses a
        ON a.run_id = p.run_id AND a.feed = p.feed AND a.chunk_start = p.chunk_start
       AND if(a.feed = 'weather', a.site_id, NULL) IS NOT DISTINCT FROM p.site_id
    GROUP BY ALL
)
SELECT * EXCLUDE (answer, third), if(answer IS NULL, 'failed', 'bad_body') AS outcome,
       if(answer IS NULL, third.status, 200)::BIGINT AS last_status,
       CASE WHEN (zone_id, feed, month_label) IN
                 (SELECT (zone_id, feed, month_label) FROM extracted_documents) THEN 'renewed'
            WHEN (zone_id, feed, month_label) IN
                 (SELECT (zone_id, feed, month_label) FROM raw_documents) THEN 'kept'
            ELSE 'missing' END AS month_state
FROM tried
WHERE json_type(CASE WHEN json_valid(answer.body) THEN answer.body END) IS DISTINCT FROM 'OBJECT'
