WITH titles AS (
    SELECT paper_id, first(title ORDER BY processed_timestamp DESC NULLS LAST, title DESC NULLS LAST) AS title
    FROM papers
    GROUP BY paper_id
)
SELECT paper_id, title, status FROM ${paper_status_stream} LEFT JOIN titles USING (paper_id)
