WITH tries AS (
    SELECT paper_id, attempt, count(*)::INT AS batches,
           min(batch_offset) FILTER (fault IS NOT NULL) AS failed_offset,
           arg_min(fault, batch_offset) FILTER (fault IS NOT NULL) AS fault
    FROM ${batch_replies}
    GROUP BY paper_id, attempt
), decided AS (
    SELECT paper_id, coalesce(
        min(attempt) FILTER (fault IS NULL),
        (SELECT max(attempt) FROM embedding_replies AS r WHERE r.paper_id = tries.paper_id AND r.attempt BETWEEN 1 AND 4),
        0
    ) AS attempts
    FROM tries
    GROUP BY paper_id
)
SELECT paper_id, batches, attempts, coalesce(fault, 'embedded') AS outcome, failed_offset
FROM tries JOIN decided USING (paper_id)
WHERE attempt = greatest(attempts, 1)
