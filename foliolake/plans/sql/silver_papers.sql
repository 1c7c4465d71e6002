SELECT paper_id, 'Dynamic Processed Paper' AS title, ${text_abstract} AS abstract, full_text,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS processed_timestamp
FROM ${page_concat}
WHERE full_text <> ''
