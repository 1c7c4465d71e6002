WITH placed AS (
    SELECT status, floor(epoch_us("timestamp") / 3600e6) - unnest(range(6)) AS first_hour
    FROM processing_events
    WHERE "timestamp" IS NOT NULL
)
SELECT to_timestamp(first_hour * 3600) AS window_start, count(*) AS events,
       count(*) FILTER (status = 'INGESTED') AS ingested,
       count(*) FILTER (starts_with(status, 'FAILED')) AS failed,
       failed / nullif(ingested + failed, 0) AS failure_rate
FROM placed
GROUP BY first_hour
