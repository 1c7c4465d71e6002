SELECT coalesce(publisher, '') AS publisher,
       to_timestamp(floor(epoch_us(publish_time) / 3600e6) * 3600) AS hour_start,
       count(*) AS deliveries,
       count(*) FILTER (delivery_attempt > 1) AS redeliveries,
       count(*) FILTER (acked_at IS NULL OR acked_at > delivered_at + INTERVAL 60 SECOND) AS missed_deadline,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM span_deliveries)
GROUP BY 1, 2
