WITH chunks AS (
    SELECT chunk_id, paper_id, chunk_index, created_at, (
        SELECT max(processed_timestamp) FROM papers
        WHERE papers.paper_id = gold.paper_id AND processed_timestamp <= created_at
    ) AS silver_at
    FROM paper_embeddings AS gold
)
SELECT chunks.*, file.*
FROM chunks LEFT JOIN LATERAL (
    SELECT "timestamp" AS ingested_at, storage_path
    FROM processing_events AS audit
    WHERE audit.paper_id = chunks.paper_id AND status = 'INGESTED' AND "timestamp" <= silver_at
    ORDER BY "timestamp" DESC, storage_path DESC NULLS LAST
    LIMIT 1
) AS file ON true
