SELECT row_no,
       if(length(chunk_id) > 25, left(chunk_id, 22) || '...', chunk_id) AS chunk_id,
       if(length(paper_id) > 25, left(paper_id, 22) || '...', paper_id) AS paper_id,
       chunk_index,
       if(length(vector_string) > 25, left(vector_string, 22) || '...', vector_string) AS vector_string
FROM (
    SELECT *, (row_number() OVER (
        ORDER BY created_at DESC NULLS LAST, chunk_id, paper_id, chunk_index, vector_string NULLS LAST
    ))::INT AS row_no
    FROM paper_embeddings
)
WHERE row_no <= 3
