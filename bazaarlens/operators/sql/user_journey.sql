-- One row per user with 0/1 flags for the three onboarding event types.
SELECT u.user_id, u.country,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS registered,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS profile_created,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS discount_used
FROM users u
