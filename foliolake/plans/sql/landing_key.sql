SELECT event_id, storage_path,
       'bronze/arxiv_papers/ingestion_date=' || timezone('UTC', "timestamp")::DATE || '/' || paper_id || '.pdf'
           AS landing_key
FROM processing_events
