WITH outcomes AS (
    SELECT DISTINCT paper_id, "timestamp" AS instant, status = 'INGESTED' AS success
    FROM processing_events
    WHERE paper_id IS NOT NULL AND "timestamp" IS NOT NULL AND (status = 'INGESTED' OR starts_with(status, 'FAILED'))
), numbered AS (
    SELECT *, count(*) FILTER (success) OVER (
        PARTITION BY paper_id ORDER BY instant, success ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS streak
    FROM outcomes
)
SELECT paper_id, min(instant) AS started_at, max(instant) FILTER (NOT success) AS last_failed_at,
       count(*) FILTER (NOT success) AS failures, max(instant) FILTER (success) AS recovered_at
FROM numbered
GROUP BY paper_id, streak
HAVING failures > 0
