WITH keys AS (
    SELECT content, regexp_extract(
        storage_path, '(?s)\Abronze/arxiv_papers/ingestion_date=(\d{4}-\d\d-\d\d)/(.*)\.pdf\z', ['day', 'id']
    ) AS key
    FROM bronze_files
), files AS (
    SELECT key.id AS paper_id, TRY_CAST(key.day AS DATE) AS ingestion_date, content FROM keys
)
SELECT paper_id, ingestion_date,
       CASE WHEN lag(content) OVER paper IS NULL THEN 'first'
            WHEN lag(content) OVER paper = content THEN 'same'
            ELSE 'changed' END AS change,
       min(ingestion_date) OVER (PARTITION BY paper_id, content) AS first_seen
FROM files
WHERE year(ingestion_date) > 0
WINDOW paper AS (PARTITION BY paper_id ORDER BY ingestion_date)
