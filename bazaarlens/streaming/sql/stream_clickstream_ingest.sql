-- One row per distinct event_id; rows sharing an event_id are identical copies.
SELECT DISTINCT event_id, user_id, event_type, timestamp FROM clickstream_events
