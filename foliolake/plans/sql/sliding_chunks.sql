WITH texts AS (
    SELECT paper_id, regexp_extract_all(full_text, ${word_pattern}) AS words FROM ${silver_compact}
), starts AS (
    SELECT paper_id, words, unnest(range(0, greatest(len(words) - 40, 1), 160)) AS first_word
    FROM texts
    WHERE len(words) > 0
)
SELECT paper_id,
       (first_word // 160)::INT AS chunk_index,
       first_word::INT AS first_word,
       least(len(words) - first_word, 200)::INT AS word_count,
       array_to_string(words[first_word + 1:first_word + 200], ' ') AS chunk_text
FROM starts
