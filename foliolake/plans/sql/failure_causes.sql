WITH messages AS (
    SELECT paper_id, "timestamp", substr(status, 9) AS message
    FROM processing_events
    WHERE starts_with(status, 'FAILED: ')
), failures AS (
    SELECT coalesce(
               'http_' || nullif(regexp_extract(message, 'status code: ([0-9]+)\z', 1), ''),
               split_part(message, chr(10), 1)
           ) AS cause,
           paper_id, count(*) AS events, max("timestamp") AS failed_at
    FROM messages
    GROUP BY ALL
)
SELECT cause, sum(events)::BIGINT AS events, count(paper_id) AS papers,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM processing_events AS later
           WHERE later.paper_id = failures.paper_id AND later.status = 'INGESTED' AND later."timestamp" > failed_at
       )) AS recovered,
       max(failed_at) AS last_seen
FROM failures
GROUP BY cause
