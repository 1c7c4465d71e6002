SELECT paper_id, chunk_index, title, chunk_text, array_to_string(${digest_vector}, ',') AS vector_string
FROM ${sliding_chunks} JOIN ${silver_compact} USING (paper_id)
