-- Partner discount use per partner.
SELECT partner_name, count(*) AS discounts, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_profiles WHERE has_pet_profile = true)) AS users_without_pet,
       min(used_at) AS first_used, max(used_at) AS last_used
FROM partner_discounts GROUP BY partner_name
