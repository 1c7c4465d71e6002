WITH keys AS (
    SELECT *, regexp_extract(
        storage_path, '(?s)\Abronze/arxiv_papers/ingestion_date=(\d{4}-\d\d-\d\d)/(.*)\.pdf\z', ['day', 'id']
    ) AS key
    FROM bronze_files
    WHERE NOT list_has_any(string_split(storage_path, '/'), ['', '.', '..'])
)
SELECT storage_path, TRY_CAST(key.day AS DATE) AS ingestion_date, key.id AS paper_id,
       sha256(content) AS content_sha256
FROM keys
WHERE year(ingestion_date) > 0
