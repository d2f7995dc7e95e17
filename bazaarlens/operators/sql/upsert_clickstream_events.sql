-- One row per event_id: the greatest (timestamp, event_type, user_id).
SELECT event_id, user_id, event_type, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, event_type DESC, user_id DESC) AS rn FROM clickstream_events)
WHERE rn = 1
