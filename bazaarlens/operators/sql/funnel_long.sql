-- The onboarding funnel as one row per country and step.
WITH j AS (
  SELECT u.user_id, u.country,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u)
SELECT country, 1 AS step_no, 'registered' AS step, sum(r)::BIGINT AS users FROM j GROUP BY country
UNION ALL SELECT country, 2, 'profile_created', sum(p)::BIGINT FROM j GROUP BY country
UNION ALL SELECT country, 3, 'discount_used', sum(d)::BIGINT FROM j GROUP BY country
