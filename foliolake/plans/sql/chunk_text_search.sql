WITH chunks AS (
    SELECT paper_id, chunk_index, chunk_text, regexp_extract_all(chunk_text, '[\p{L}\p{M}\p{N}]+') AS runs
    FROM ${gold_compact} WHERE len(runs) > 0
),
postings AS (
    SELECT paper_id, chunk_index, length, lower(run) AS term, count(*) AS tf
    FROM (SELECT paper_id, chunk_index, len(runs) AS length, unnest(runs) AS run FROM chunks) GROUP BY ALL
),
rarities AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM chunks) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity
    FROM postings GROUP BY term
),
asked AS (
    SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{M}\p{N}]+'))) AS term
    FROM questions
),
scores AS (
    SELECT question_id, paper_id, chunk_index,
           sum(rarity * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(runs)) FROM chunks)))) AS score
    FROM asked JOIN rarities USING (term) JOIN postings USING (term) GROUP BY ALL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, paper_id, chunk_index))::INT
           AS hit_rank,
       paper_id, chunk_index, chunk_text, score
FROM scores JOIN chunks USING (paper_id, chunk_index)
QUALIFY hit_rank <= 10
