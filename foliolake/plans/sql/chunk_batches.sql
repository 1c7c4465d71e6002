SELECT paper_id, min(chunk_index) AS batch_offset, count(*)::INT AS batch_size,
       list(chunk_text ORDER BY chunk_index) AS chunks
FROM ${sliding_chunks}
GROUP BY paper_id, chunk_index // 32
