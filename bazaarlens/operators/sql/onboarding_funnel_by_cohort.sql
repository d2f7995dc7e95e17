-- Onboarding funnel per country and Monday-based registration week.
WITH j AS (
  SELECT u.country, date_trunc('week', u.registered_at)::DATE AS cohort_week,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u)
SELECT country, cohort_week, count(*) AS users, sum(r)::BIGINT AS registered, sum(p)::BIGINT AS profile_created, sum(d)::BIGINT AS discount_used,
       round_even(100.0 * sum(d) / count(*) * 100, 0) / 100 AS pct_discount_of_users
FROM j GROUP BY country, cohort_week
