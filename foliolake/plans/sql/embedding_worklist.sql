SELECT paper_id, title, full_text
FROM ${silver_compact}
WHERE paper_id NOT IN (SELECT paper_id FROM paper_embeddings)
