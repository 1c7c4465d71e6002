SELECT message_id, publisher, payload, delivered_at + INTERVAL 60 SECOND AS dead_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN NOT is_valid THEN 'invalid'
            WHEN message_id IN (SELECT message_id FROM span_deliveries WHERE acked_at IS NOT NULL) THEN 'handled'
            ELSE 'replay' END AS verdict
FROM ${parsed_deliveries}
WHERE delivery_attempt = 5
  AND message_id IN (SELECT message_id FROM ${deciding_deliveries} WHERE route = 'dead_letter')
