WITH logged AS (
    SELECT storage_path AS object_key, count(*) AS times
    FROM processing_events
    WHERE status = 'INGESTED' AND storage_path <> ''
    GROUP BY storage_path
)
SELECT object_key, coalesce(times, 0) AS events, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN times IS NULL THEN 'unlogged'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS state
FROM logged FULL JOIN (SELECT * FROM lake_objects WHERE starts_with(object_key, 'bronze/')) USING (object_key)
