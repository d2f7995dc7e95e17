-- Per event type: rows, distinct known users and their share of all users.
SELECT event_type, count(*) AS events,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM users)) AS users,
       round_even(100.0 * count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM users)) / nullif((SELECT count(*) FROM users), 0) * 100, 0) / 100 AS pct_of_users
FROM clickstream_events GROUP BY event_type
