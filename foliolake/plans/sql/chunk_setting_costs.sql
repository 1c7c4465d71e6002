WITH settings(chunk_size, overlap) AS (
    VALUES (200, 40), (200, 0), (100, 20), (400, 80)
), costs AS (
    SELECT chunk_size, overlap, n,
           CASE WHEN n > 0 THEN greatest(ceil((n - overlap) / (chunk_size - overlap)), 1) END AS c
    FROM settings
    LEFT JOIN (SELECT len(regexp_extract_all(full_text, ${word_pattern})) AS n FROM ${silver_compact}) ON n > 0
)
SELECT chunk_size, overlap, count(n) AS papers,
       coalesce(sum(c), 0)::BIGINT AS chunks,
       coalesce(sum(n + (c - 1) * overlap), 0)::BIGINT AS words_sent,
       coalesce(sum(ceil(c / 32)), 0)::BIGINT AS requests,
       words_sent / sum(n) AS overhead
FROM costs
GROUP BY chunk_size, overlap
