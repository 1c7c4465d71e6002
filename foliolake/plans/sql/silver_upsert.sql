WITH fresh AS ${silver_papers},
matched AS (
    SELECT paper_id, stored, fresh,
           CASE WHEN stored.copies IS NULL THEN 'inserted'
                WHEN fresh.full_text IS NULL OR fresh.full_text = stored.full_text THEN 'kept'
                ELSE 'updated' END AS action
    FROM ${silver_compact} AS stored FULL JOIN fresh USING (paper_id)
)
SELECT paper_id,
       if(action = 'inserted', fresh.title, stored.title) AS title,
       if(action = 'kept', stored.abstract, fresh.abstract) AS abstract,
       if(action = 'kept', stored.full_text, fresh.full_text) AS full_text,
       action
FROM matched
