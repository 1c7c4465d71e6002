SELECT message_id, route, delivery_attempt AS attempts, payload FROM ${deciding_deliveries}
