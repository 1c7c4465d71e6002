WITH texts AS (
    SELECT doc_id::VARCHAR AS paper_id, regexp_extract(text, ${stripped_pattern}) AS full_text,
           regexp_extract_all(text, ${word_pattern}) AS words
    FROM documents
), starts AS (
    SELECT paper_id, words, ${text_abstract} AS abstract,
           unnest(range(0, greatest(len(words) - 40, 1), 160)) AS first_word
    FROM texts
    WHERE len(words) > 0
), chunks AS (
    SELECT paper_id, abstract, (first_word // 160)::INT AS chunk_index,
           array_to_string(words[first_word + 1:first_word + 200], ' ') AS chunk_text
    FROM starts
)
SELECT paper_id, chunk_index, chunk_text, array_to_string(${digest_vector}, ',') AS vector_string, abstract
FROM chunks
