SELECT event_id, paper_id, status, "timestamp",
       CASE WHEN paper_id IS NULL THEN 'no_paper_id' WHEN "timestamp" IS NULL THEN 'no_timestamp' END AS reason
FROM processing_events
