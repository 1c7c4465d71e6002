SELECT paper_id,
       first(status ORDER BY "timestamp" DESC NULLS LAST, status DESC NULLS LAST) AS status,
       max("timestamp") AS status_at,
       first(storage_path ORDER BY "timestamp" DESC NULLS LAST, storage_path DESC NULLS LAST)
           FILTER (status = 'INGESTED') AS last_good_path,
       count(*) AS events
FROM processing_events
WHERE paper_id IS NOT NULL
GROUP BY paper_id
