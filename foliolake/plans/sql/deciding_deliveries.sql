-- The delivery that decides each message's route.
WITH counted AS (
    SELECT *, coalesce(acked_at <= delivered_at + INTERVAL 60 SECOND, false) AS succeeded
    FROM span_deliveries
    WHERE delivery_attempt BETWEEN 1 AND 5
)
SELECT *, CASE WHEN succeeded THEN 'main' WHEN delivery_attempt = 5 THEN 'dead_letter' ELSE 'pending' END AS route
FROM counted
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY succeeded DESC, if(succeeded, delivery_attempt, -delivery_attempt)
) = 1
