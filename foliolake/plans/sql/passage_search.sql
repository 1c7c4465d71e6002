WITH best AS (
    SELECT * FROM ${question_scores}
    QUALIFY row_number() OVER (PARTITION BY question_id, paper_id ORDER BY round(score, 9) DESC, chunk_index) = 1
), hits AS (
    SELECT question_id,
           (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, paper_id))::INT AS hit_rank,
           paper_id, chunk_index, score
    FROM best
    QUALIFY hit_rank <= 5
), covered AS (
    SELECT question_id, hit_rank, near.chunk_index AS place,
           regexp_extract_all(near.chunk_text, ${word_pattern}) AS words,
           lag(near.chunk_index) OVER (PARTITION BY question_id, hit_rank ORDER BY near.chunk_index) AS previous
    FROM hits JOIN ${gold_compact} AS near
        ON near.paper_id = hits.paper_id AND abs(near.chunk_index::BIGINT - hits.chunk_index) <= 1
    WHERE near.chunk_text IS NOT NULL
), passages AS (
    SELECT question_id, hit_rank,
           array_to_string(flatten(list(if(previous + 1 = place, words[41:], words) ORDER BY place)), ' ') AS text
    FROM covered
    GROUP BY question_id, hit_rank
)
SELECT hits.*, coalesce(text, '') AS passage FROM hits LEFT JOIN passages USING (question_id, hit_rank)
