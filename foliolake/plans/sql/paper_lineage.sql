WITH bronze AS (
    SELECT paper_id,
           count(*) FILTER (status = 'INGESTED') AS landed,
           count(*) FILTER (starts_with(status, 'FAILED')) AS failures,
           min("timestamp") FILTER (status = 'INGESTED') AS first_ingested_at
    FROM processing_events
    WHERE paper_id IS NOT NULL
    GROUP BY paper_id
), silver AS (
    SELECT paper_id, count(*) AS texts, min(processed_timestamp) AS first_silver_at FROM papers GROUP BY paper_id
), gold AS (
    SELECT paper_id, count(*) AS chunks, min(created_at) AS first_gold_at FROM paper_embeddings GROUP BY paper_id
)
SELECT paper_id,
       coalesce(landed, 0) AS ingested, coalesce(failures, 0) AS failed,
       coalesce(texts, 0) AS silver_rows, coalesce(chunks, 0) AS gold_rows,
       first_ingested_at, first_silver_at, first_gold_at,
       CASE WHEN chunks > 0 THEN 'gold' WHEN texts > 0 THEN 'silver' WHEN landed > 0 THEN 'bronze'
            WHEN failures > 0 THEN 'failed' ELSE 'unknown' END AS stage,
       (gold_rows > 0 AND silver_rows = 0) OR (silver_rows > 0 AND ingested = 0) AS broken
FROM bronze FULL JOIN silver USING (paper_id) FULL JOIN gold USING (paper_id)
