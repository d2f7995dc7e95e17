-- Onboarding funnel honouring event order, per country.
WITH e AS (SELECT DISTINCT user_id, event_type, timestamp FROM clickstream_events WHERE user_id IN (SELECT user_id FROM users)),
r AS (SELECT user_id, min(timestamp) AS r FROM e WHERE event_type = 'user_registered' GROUP BY user_id),
p AS (SELECT e.user_id, min(e.timestamp) AS p FROM e JOIN r USING (user_id) WHERE e.event_type = 'pet_profile_created' AND e.timestamp >= r.r GROUP BY e.user_id),
d AS (SELECT e.user_id, min(e.timestamp) AS d FROM e JOIN p USING (user_id) WHERE e.event_type = 'partner_discount_used' AND e.timestamp >= p.p GROUP BY e.user_id),
c AS (
  SELECT u.country, count(*) AS users, count(r.r) AS registered, count(p.p) AS profile_after_registration, count(d.d) AS discount_after_profile
  FROM users u LEFT JOIN r USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN d USING (user_id) GROUP BY u.country)
SELECT *, round_even(100.0 * profile_after_registration / nullif(registered, 0) * 100, 0) / 100 AS pct_profile_of_registered,
       round_even(100.0 * discount_after_profile / nullif(profile_after_registration, 0) * 100, 0) / 100 AS pct_discount_of_profile
FROM c
