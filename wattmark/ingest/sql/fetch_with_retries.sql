WITH answers AS (
    SELECT run_id, feed, chunk_start, site_id,
           min({'attempt': attempt, 'response_id': response_id, 'body': response_body})
               FILTER (http_status = 200 AND attempt IN (1, 2, 3)) AS answer
    FROM api_responses GROUP BY ALL
)
SELECT run_id, feed, chunk_start, site_id,
       CASE WHEN answer IS NULL THEN 'failed'
            WHEN json_type(CASE WHEN json_valid(answer.body) THEN answer.body END) = 'OBJECT'
                THEN 'ok'
            ELSE 'bad_body' END AS outcome,
       coalesce(answer.attempt, 3)::BIGINT AS attempts_used,
       coalesce([0, 1, 3][answer.attempt], 7)::BIGINT AS wait_seconds,
       answer.response_id AS response_id, length(answer.body) AS body_chars
FROM answers
