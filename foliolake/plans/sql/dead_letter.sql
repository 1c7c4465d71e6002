SELECT message_id,
       if(json_valid(payload), 'main', 'dead_letter') AS route,
       if(json_valid(payload), 1, 5) AS attempts,
       payload
FROM span_deliveries
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivery_attempt) = 1
