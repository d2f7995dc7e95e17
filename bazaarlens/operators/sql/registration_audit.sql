-- Registration events per user, and events of unknown users.
WITH r AS (SELECT user_id, count(DISTINCT event_id) AS regs FROM clickstream_events WHERE event_type = 'user_registered' GROUP BY user_id),
u AS (SELECT count(*) AS users, count(r.regs) AS registered, count(*) FILTER (WHERE r.regs >= 2) AS multiple_registrations
      FROM users LEFT JOIN r USING (user_id))
SELECT users, registered, users - registered AS missing_registration, multiple_registrations,
       (SELECT count(DISTINCT event_id) FROM clickstream_events WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user_events
FROM u
