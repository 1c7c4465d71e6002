SELECT event_id, paper_id, storage_path
FROM processing_events
WHERE status = 'INGESTED' AND contains(storage_path, 'ingestion_date=2026-02-28')
