SELECT paper_id,
       count(*)::INT AS pages,
       (count(*) FILTER (page_text <> ''))::INT AS text_pages,
       regexp_extract(
           coalesce(string_agg(nullif(page_text, ''), chr(10) ORDER BY page_index), ''), ${stripped_pattern}
       ) AS full_text
FROM (SELECT DISTINCT * FROM paper_pages)
GROUP BY paper_id
