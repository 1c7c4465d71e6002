WITH wanted AS (
    SELECT paper_id, count(chunk_index)::INT AS chunks
    FROM (SELECT DISTINCT paper_id FROM papers) LEFT JOIN ${sliding_chunks} USING (paper_id)
    GROUP BY paper_id
), held AS (
    SELECT paper_id, list(chunk_index) AS indexes, count(${vector_problem})::INT AS bad
    FROM ${gold_compact}
    GROUP BY paper_id
), papers_seen AS (
    SELECT paper_id, coalesce(chunks, 0) AS expected, coalesce(indexes, []) AS indexes, coalesce(bad, 0) AS bad_vectors
    FROM wanted FULL JOIN held USING (paper_id)
)
SELECT paper_id, expected, len(indexes)::INT AS stored,
       list_filter(range(expected), lambda i: NOT list_contains(indexes, i))::INT[] AS missing,
       len(list_filter(indexes, lambda i: i < 0 OR i >= expected))::INT AS extra,
       bad_vectors,
       list_sort(indexes) = range(expected) AND bad_vectors = 0 AS complete
FROM papers_seen
