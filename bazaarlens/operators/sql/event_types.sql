-- Distinct event types as stored, with their row counts.
SELECT event_type, count(*) AS events FROM clickstream_events GROUP BY event_type
