SELECT *, count(*) OVER (PARTITION BY paper_id, chunk_index) AS copies
FROM paper_embeddings
QUALIFY row_number() OVER (
    PARTITION BY paper_id, chunk_index
    ORDER BY created_at DESC NULLS LAST, chunk_id DESC, chunk_text DESC NULLS LAST,
             vector_string DESC NULLS LAST, title DESC NULLS LAST
) = 1
