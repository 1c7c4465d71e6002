SELECT event_id, "timestamp", 'evt_' || floor(epoch_us("timestamp") / 1e6)::BIGINT AS derived_id
FROM processing_events
