-- Null or repeated first-column keys per table, and whether the repeats are identical.
SELECT 'cities' AS table_name, city_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT city_id, city_name, country, count(*) AS c FROM cities GROUP BY ALL) GROUP BY city_id
HAVING sum(c) > 1 OR city_id IS NULL
UNION ALL
SELECT 'categories' AS table_name, category_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT category_id, category_name, parent_id, count(*) AS c FROM categories GROUP BY ALL) GROUP BY category_id
HAVING sum(c) > 1 OR category_id IS NULL
UNION ALL
SELECT 'users' AS table_name, user_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT user_id, registered_at, country, city_id, email, count(*) AS c FROM users GROUP BY ALL) GROUP BY user_id
HAVING sum(c) > 1 OR user_id IS NULL
UNION ALL
SELECT 'user_profiles' AS table_name, profile_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT profile_id, user_id, has_pet_profile, pet_type, pet_name, updated_at, count(*) AS c FROM user_profiles GROUP BY ALL) GROUP BY profile_id
HAVING sum(c) > 1 OR profile_id IS NULL
UNION ALL
SELECT 'listings' AS table_name, listing_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT listing_id, seller_id, category_id, city_id, title, description, price, created_at, status, view_count, count(*) AS c FROM listings GROUP BY ALL) GROUP BY listing_id
HAVING sum(c) > 1 OR listing_id IS NULL
UNION ALL
SELECT 'listing_promotions' AS table_name, promo_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT promo_id, listing_id, promo_type, amount_paid, purchased_at, count(*) AS c FROM listing_promotions GROUP BY ALL) GROUP BY promo_id
HAVING sum(c) > 1 OR promo_id IS NULL
UNION ALL
SELECT 'view_bookings' AS table_name, booking_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT booking_id, listing_id, buyer_id, booking_fee, booked_at, status, count(*) AS c FROM view_bookings GROUP BY ALL) GROUP BY booking_id
HAVING sum(c) > 1 OR booking_id IS NULL
UNION ALL
SELECT 'deals' AS table_name, deal_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT deal_id, booking_id, deal_amount, closed_at, count(*) AS c FROM deals GROUP BY ALL) GROUP BY deal_id
HAVING sum(c) > 1 OR deal_id IS NULL
UNION ALL
SELECT 'partner_discounts' AS table_name, discount_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT discount_id, user_id, partner_name, discount_code, used_at, count(*) AS c FROM partner_discounts GROUP BY ALL) GROUP BY discount_id
HAVING sum(c) > 1 OR discount_id IS NULL
UNION ALL
SELECT 'clickstream_events' AS table_name, event_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT event_id, user_id, event_type, timestamp, count(*) AS c FROM clickstream_events GROUP BY ALL) GROUP BY event_id
HAVING sum(c) > 1 OR event_id IS NULL
UNION ALL
SELECT 'listing_moderation_logs' AS table_name, log_id::BIGINT AS key_value, sum(c)::BIGINT AS occurrences, count(*) = 1 AS identical
FROM (SELECT log_id, listing_id, flag_reason, flagged_at, resolved, count(*) AS c FROM listing_moderation_logs GROUP BY ALL) GROUP BY log_id
HAVING sum(c) > 1 OR log_id IS NULL
