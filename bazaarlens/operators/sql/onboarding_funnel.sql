-- Onboarding step counts per country with conversion percentages.
WITH j AS (
  SELECT u.user_id, u.country,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u),
s AS (SELECT country, sum(r)::BIGINT AS registered, sum(p)::BIGINT AS profile_created, sum(d)::BIGINT AS discount_used FROM j GROUP BY country)
SELECT country, registered, profile_created, discount_used,
       round_even(100.0 * profile_created / nullif(registered, 0) * 100, 0) / 100 AS pct_profile_of_registered,
       round_even(100.0 * discount_used / nullif(profile_created, 0) * 100, 0) / 100 AS pct_discount_of_profile,
       round_even(100.0 * discount_used / nullif(registered, 0) * 100, 0) / 100 AS pct_discount_of_registered
FROM s
