WITH dated AS (
    SELECT *, timezone('UTC', "timestamp")::DATE AS event_date FROM processing_events WHERE "timestamp" IS NOT NULL
), marked AS (
    SELECT *, min(event_date) FILTER (status = 'INGESTED') OVER (PARTITION BY paper_id) AS first_date FROM dated
), daily AS (
    SELECT event_date, count(*) AS events,
           count(*) FILTER (status = 'INGESTED') AS ingested,
           count(*) FILTER (starts_with(status, 'FAILED')) AS failed,
           count(DISTINCT paper_id) FILTER (status = 'INGESTED') AS papers,
           count(DISTINCT paper_id) FILTER (first_date = event_date) AS new_papers
    FROM marked
    GROUP BY event_date
)
SELECT *, sum(failed) OVER past_week / nullif(sum(ingested + failed) OVER past_week, 0) AS failure_rate_7d
FROM daily
WINDOW past_week AS (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
