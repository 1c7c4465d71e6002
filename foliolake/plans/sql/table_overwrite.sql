SELECT DISTINCT * FROM processing_events
