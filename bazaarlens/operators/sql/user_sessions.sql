-- Visits per user: a gap of more than 30 minutes starts a new one.
WITH e AS (SELECT event_id, min(user_id) AS user_id, min(event_type) AS event_type, min("timestamp") AS ts
           FROM clickstream_events GROUP BY event_id),
g AS (SELECT *, coalesce(ts - lag(ts) OVER u > INTERVAL 30 MINUTE, true) AS starts FROM e WINDOW u AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(starts::int) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'search_performed') AS searches,
       count(*) FILTER (WHERE event_type = 'listing_viewed') AS listing_views
FROM s GROUP BY user_id, session
