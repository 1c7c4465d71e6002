SELECT paper_id, title,
       list(chunk_text ORDER BY chunk_index) AS chunks,
       list(${digest_vector} ORDER BY chunk_index) AS vectors,
       NULL::VARCHAR AS error
FROM ${gold_from_silver_stream}
GROUP BY paper_id, title
