SELECT (row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, event_id, paper_id, storage_path, status))::INT
           AS row_no, *
FROM processing_events
QUALIFY row_no <= 20
