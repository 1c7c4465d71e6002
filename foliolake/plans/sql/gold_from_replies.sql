WITH replies AS ${batch_replies},
whole AS (
    SELECT paper_id, attempt FROM replies GROUP BY paper_id, attempt HAVING count(fault) = 0
)
SELECT paper_id, (batch_offset + unnest(range(len(chunks))))::INT AS chunk_index, unnest(chunks) AS chunk_text,
       attempt, unnest(vectors) AS embedding
FROM replies JOIN (SELECT paper_id, min(attempt) AS attempt FROM whole GROUP BY paper_id) USING (paper_id, attempt)
