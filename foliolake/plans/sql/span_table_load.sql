WITH messages AS (
    SELECT * FROM ${parsed_deliveries}
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivery_attempt) = 1
)
SELECT trace_id, span_id, parent_span_id, name, status, start_us, end_us - start_us AS duration_us, publisher,
       message_id
FROM messages
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY publish_time DESC, message_id DESC) = 1
