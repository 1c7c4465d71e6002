-- One row for each batch and attempt, with its vectors and what is wrong with the reply, if anything.
WITH replies AS (
    SELECT DISTINCT paper_id, attempt, batch_offset, status_code, true AS recorded,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS items
    FROM embedding_replies
), tries AS (
    SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM ${chunk_batches}
), matched AS (
    SELECT *, list_transform(items, lambda item: list_transform(
        json_extract(item, '$.embedding[*]'),
        lambda x: CASE WHEN json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(x AS DOUBLE) END
    )) AS vectors
    FROM tries LEFT JOIN replies USING (paper_id, attempt, batch_offset)
)
SELECT paper_id, attempt, batch_offset, chunks, vectors,
       CASE WHEN recorded IS NULL THEN 'no_reply'
            WHEN status_code IS NULL THEN 'timeout'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN len(vectors) = batch_size AND list_bool_and(list_transform(
                vectors, lambda v: len(v) = 32 AND len(list_filter(v, lambda x: isfinite(x))) = 32
            )) THEN NULL
            ELSE 'bad_body' END AS fault
FROM matched
