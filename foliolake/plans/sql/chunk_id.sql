SELECT chunk_id, paper_id, chunk_index,
       'chk_' || left(sha256(concat_ws(':', paper_id, chunk_index, chunk_text)), 12) AS content_id
FROM paper_embeddings
