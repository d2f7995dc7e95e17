-- The three onboarding events complete tracking would have logged.
SELECT 3 * user_id AS event_id, user_id, 'user_registered' AS event_type, registered_at AS timestamp FROM users
UNION ALL
SELECT 3 * user_id + 1, user_id, 'pet_profile_created', min(updated_at) FROM user_profiles
WHERE has_pet_profile = true AND user_id IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 3 * user_id + 2, user_id, 'partner_discount_used', min(used_at) FROM partner_discounts
WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id
