-- Buyer and seller shares of profile rows by pet-profile flag.
SELECT has_pet_profile, count(*) AS profiles,
       round_even(count(*) FILTER (WHERE user_id IN (SELECT buyer_id FROM view_bookings)) / count(*) * 10000, 0) / 10000 AS buyer_share,
       round_even(count(*) FILTER (WHERE user_id IN (SELECT seller_id FROM listings)) / count(*) * 10000, 0) / 10000 AS seller_share
FROM user_profiles WHERE has_pet_profile IS NOT NULL GROUP BY has_pet_profile
