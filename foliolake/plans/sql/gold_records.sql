SELECT 'chk_' || left(sha256(concat_ws(':', paper_id, chunk_index, chunk_text)), 12) AS chunk_id,
       paper_id, title, chunk_index, chunk_text, vector_string,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS created_at
FROM ${gold_from_silver_stream}
