WITH stored AS (
    SELECT *, ${vector_problem} AS problem FROM ${gold_compact}
)
SELECT paper_id, chunk_index,
       CASE WHEN stored.copies IS NULL THEN 'inserted'
            WHEN wanted.chunk_text IS NULL THEN 'deleted'
            WHEN wanted.chunk_text = stored.chunk_text AND problem IS NULL THEN 'kept'
            ELSE 'updated' END AS action,
       wanted.chunk_text,
       if(action = 'kept', stored.vector_string, wanted.vector_string) AS vector_string
FROM stored FULL JOIN ${gold_from_silver_stream} AS wanted USING (paper_id, chunk_index)
