SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, paper_id, chunk_index))::INT
           AS hit_rank,
       paper_id, chunk_index, chunk_text, score
FROM ${question_scores}
QUALIFY hit_rank <= 10
