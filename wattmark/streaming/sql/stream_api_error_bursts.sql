WITH failures AS (
    SELECT DISTINCT response_id, zone_id, feed, responded_at, http_status FROM api_responses
    WHERE http_status IS DISTINCT FROM 200
), flagged AS (
    SELECT *, responded_at - INTERVAL 5 MINUTE
                  > lag(responded_at) OVER (PARTITION BY feed ORDER BY responded_at) AS after_pause
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY feed ORDER BY responded_at) AS burst
    FROM flagged
)
SELECT feed, min(responded_at) AS first_failure_at, max(responded_at) AS last_failure_at,
       count(*) AS failure_count, count(DISTINCT zone_id) AS zone_count,
       count(*) FILTER (http_status IS NULL) AS no_answer_count,
       count(*) FILTER (http_status = 429) AS throttled_count
FROM numbered GROUP BY feed, burst
