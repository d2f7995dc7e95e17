-- The current profile row per user: greatest updated_at (null oldest), ties by greatest profile_id.
SELECT user_id, profile_id, has_pet_profile, pet_type, pet_name, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, profile_id DESC) AS rn FROM user_profiles)
WHERE rn = 1
