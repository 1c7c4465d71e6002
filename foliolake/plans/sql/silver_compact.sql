SELECT *, count(*) OVER (PARTITION BY paper_id) AS copies
FROM papers
QUALIFY row_number() OVER (
    PARTITION BY paper_id
    ORDER BY processed_timestamp DESC NULLS LAST, full_text DESC NULLS LAST, title DESC NULLS LAST,
             abstract DESC NULLS LAST
) = 1
