WITH chunks AS (
    SELECT paper_id, chunk_index, regexp_extract_all(chunk_text, ${word_pattern}) AS words FROM ${gold_compact}
), seams AS (
    SELECT *, coalesce(
        words IS NOT NULL AND chunk_index = row_number() OVER paper - 1 AND (
            lead(chunk_index) OVER paper IS NULL
            OR (len(words) = 200 AND words[161:200] = (lead(words) OVER paper)[1:40])
        ), false) AS fits
    FROM chunks
    WINDOW paper AS (PARTITION BY paper_id ORDER BY chunk_index)
)
SELECT paper_id, count(*)::INT AS chunks, bool_and(fits) AS restorable,
       CASE WHEN bool_and(fits) THEN coalesce(
           array_to_string(flatten(list(if(chunk_index = 0, words, words[41:]) ORDER BY chunk_index)), ' '), ''
       ) END AS restored_text
FROM seams
GROUP BY paper_id
