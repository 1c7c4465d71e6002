WITH chunks AS (
    SELECT timezone('UTC', created_at)::DATE AS run_date,
           len(regexp_extract_all(chunk_text, ${word_pattern})) AS size,
           row_number() OVER (PARTITION BY paper_id, chunk_text ORDER BY created_at) > 1 AS is_repeat
    FROM paper_embeddings
    WHERE chunk_text IS NOT NULL AND created_at IS NOT NULL
)
SELECT run_date, count(*) AS chunks, sum(size)::BIGINT AS words,
       count(*) FILTER (is_repeat) AS repeated_chunks,
       coalesce(sum(size) FILTER (is_repeat), 0)::BIGINT AS repeated_words,
       repeated_words / nullif(words, 0) AS waste_share
FROM chunks
GROUP BY run_date
