-- The cosine of every usable question with every searchable chunk. Vectors are first scaled by their peak.
WITH chunks AS (
    SELECT paper_id, chunk_index, chunk_text, TRY_CAST(string_split(vector_string, ',') AS DOUBLE[]) AS vector,
           greatest(list_max(vector), -list_min(vector)) AS peak
    FROM ${gold_compact}
    WHERE ${vector_problem} IS NULL
), asked AS (
    SELECT question_id, embedding, greatest(list_max(embedding), -list_min(embedding)) AS question_peak
    FROM questions
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32 AND question_peak > 0
)
SELECT question_id, paper_id, chunk_index, chunk_text,
       list_cosine_similarity(
           list_transform(vector, lambda x: x / peak), list_transform(embedding, lambda x: x / question_peak)
       ) AS score
FROM asked, chunks
