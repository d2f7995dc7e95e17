-- Share of pet profiles whose owner used a partner discount, per pet type.
SELECT pet_type, count(*) AS profiles,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM partner_discounts)) AS discounts,
       round_even(100.0 * count(*) FILTER (WHERE user_id IN (SELECT user_id FROM partner_discounts)) / count(*) * 100, 0) / 100 AS pct_discount
FROM user_profiles WHERE has_pet_profile = true AND pet_type IS NOT NULL GROUP BY pet_type
