-- Users lost at each onboarding step and in total.
WITH j AS (
  SELECT (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u),
s AS (SELECT coalesce(sum(r), 0)::BIGINT AS r, coalesce(sum(p), 0)::BIGINT AS p, coalesce(sum(d), 0)::BIGINT AS d FROM j)
SELECT 1 AS step_no, 'registered' AS step, r AS users, NULL::BIGINT AS lost_from_previous, 0::BIGINT AS lost_total FROM s
UNION ALL SELECT 2, 'profile_created', p, r - p, r - p FROM s
UNION ALL SELECT 3, 'discount_used', d, p - d, r - d FROM s
