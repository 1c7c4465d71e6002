SELECT DISTINCT message_id, publisher, publish_time, payload, timezone('UTC', publish_time)::DATE AS publish_date
FROM span_deliveries
