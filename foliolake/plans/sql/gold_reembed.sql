SELECT chunk_id, paper_id, chunk_index, ${digest_vector} AS embedding
FROM ${gold_compact}
WHERE chunk_text <> ''
