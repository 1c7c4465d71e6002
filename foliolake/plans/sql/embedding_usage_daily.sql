WITH replies AS (
    SELECT DISTINCT *,
           CASE WHEN status_code = 200 AND json_valid(body)
                THEN json_extract(body, '$.usage.total_tokens')::VARCHAR END AS stated
    FROM embedding_replies
), billed AS (
    SELECT *, CASE WHEN regexp_full_match(stated, '[0-9]+') THEN stated::BIGINT ELSE 0 END AS cost FROM replies
)
SELECT timezone('UTC', received_at)::DATE AS usage_date,
       count(*) AS requests, count(DISTINCT paper_id) AS papers,
       count(*) FILTER (status_code IS NULL) AS timeouts,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors,
       sum(cost)::BIGINT AS tokens,
       sum(if(attempt > 1, cost, 0))::BIGINT AS retry_tokens
FROM billed
GROUP BY usage_date
