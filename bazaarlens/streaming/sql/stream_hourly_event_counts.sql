-- Distinct events per whole hour and event type.
SELECT date_trunc('hour', timestamp) AS window_start, event_type, count(DISTINCT event_id) AS events
FROM clickstream_events GROUP BY 1, 2
