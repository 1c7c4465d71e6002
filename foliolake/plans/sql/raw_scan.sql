SELECT DISTINCT storage_path, octet_length(content) AS size_bytes
FROM processing_events LEFT JOIN bronze_files USING (storage_path)
WHERE status = 'INGESTED' AND contains(storage_path, 'ingestion_date=')
