WITH rejected AS (
    SELECT paper_id, count(*) AS rejections, max(rejected_at) AS rejected_at FROM embedding_rejects GROUP BY paper_id
),
answered AS ${gold_from_replies},
outcomes AS (
    SELECT paper_id, rejections,
           CASE WHEN EXISTS (FROM paper_embeddings g WHERE g.paper_id = r.paper_id AND created_at > rejected_at)
                    THEN 'resolved'
                WHEN paper_id NOT IN (SELECT paper_id FROM ${sliding_chunks}) THEN 'no_text'
                WHEN paper_id IN (SELECT paper_id FROM answered) THEN 'embedded'
                ELSE 'rejected' END AS outcome
    FROM rejected r
)
SELECT o.paper_id, coalesce(chunk_index, -1) AS chunk_index, outcome, rejections, chunk_text, embedding
FROM outcomes o LEFT JOIN answered a ON a.paper_id = o.paper_id AND outcome = 'embedded'
