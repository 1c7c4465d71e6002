SELECT DISTINCT paper_id, 'https://preprints.example/pdf/' || paper_id || '.pdf' AS download_url
FROM processing_events
WHERE paper_id IS NOT NULL
