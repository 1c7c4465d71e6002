SELECT chunk_id, paper_id, chunk_index,
       CASE WHEN problem IS NULL THEN TRY_CAST(string_split(vector_string, ',') AS DOUBLE[]) END AS embedding,
       problem
FROM (SELECT *, ${vector_problem} AS problem FROM paper_embeddings)
