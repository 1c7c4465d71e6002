WITH marked AS (
    SELECT paper_id, regexp_extract(storage_path, '(?s)ingestion_date=(.{0,10})', 1) AS day_text
    FROM processing_events
    WHERE status = 'INGESTED' AND paper_id IS NOT NULL
), landed AS (
    SELECT paper_id, TRY_CAST(day_text AS DATE) AS ingestion_date, count(*) AS events
    FROM marked
    WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(day_text AS DATE)) > 0
    GROUP BY ALL
), silver AS (
    SELECT paper_id, processed_timestamp, timezone('UTC', processed_timestamp)::DATE AS processed_on FROM papers
)
SELECT paper_id, ingestion_date, events,
       min(processed_timestamp) FILTER (processed_on > ingestion_date) AS caught_up_at
FROM landed LEFT JOIN silver USING (paper_id)
GROUP BY paper_id, ingestion_date, events
HAVING count(*) FILTER (processed_on = ingestion_date) = 0
