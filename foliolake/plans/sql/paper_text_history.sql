WITH observed AS (
    SELECT paper_id, processed_timestamp AS seen_at, max(full_text) AS text
    FROM papers
    WHERE processed_timestamp IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER paper = 1 OR text IS DISTINCT FROM lag(text) OVER paper AS is_new
    FROM observed
    WINDOW paper AS (PARTITION BY paper_id ORDER BY seen_at)
), numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY paper_id ORDER BY seen_at))::INT AS version FROM marked
)
SELECT paper_id, version, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY paper_id ORDER BY version) AS valid_to,
       count(*) AS observations, sha256(max(text)) AS text_sha256
FROM numbered
GROUP BY paper_id, version
