-- Rows read, loaded, rejected and dropped as copies per table.
SELECT 'cities' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (city_id IS NULL OR city_name IS NULL OR coalesce(length(city_name) > 50, false) OR country IS NULL OR coalesce(length(country) > 10, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE city_id IS NULL OR city_name IS NULL OR coalesce(length(city_name) > 50, false) OR country IS NULL OR coalesce(length(country) > 10, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (city_id IS NULL OR city_name IS NULL OR coalesce(length(city_name) > 50, false) OR country IS NULL OR coalesce(length(country) > 10, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY city_id) AS v FROM (SELECT city_id, city_name, country, count(*) AS c FROM cities GROUP BY ALL))
UNION ALL
SELECT 'categories' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (category_id IS NULL OR category_name IS NULL OR coalesce(length(category_name) > 100, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE category_id IS NULL OR category_name IS NULL OR coalesce(length(category_name) > 100, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (category_id IS NULL OR category_name IS NULL OR coalesce(length(category_name) > 100, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY category_id) AS v FROM (SELECT category_id, category_name, parent_id, count(*) AS c FROM categories GROUP BY ALL))
UNION ALL
SELECT 'users' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (user_id IS NULL OR registered_at IS NULL OR country IS NULL OR coalesce(length(country) > 10, false) OR city_id IS NULL OR coalesce(length(email) > 100, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE user_id IS NULL OR registered_at IS NULL OR country IS NULL OR coalesce(length(country) > 10, false) OR city_id IS NULL OR coalesce(length(email) > 100, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (user_id IS NULL OR registered_at IS NULL OR country IS NULL OR coalesce(length(country) > 10, false) OR city_id IS NULL OR coalesce(length(email) > 100, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS v FROM (SELECT user_id, registered_at, country, city_id, email, count(*) AS c FROM users GROUP BY ALL))
UNION ALL
SELECT 'user_profiles' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (profile_id IS NULL OR user_id IS NULL OR coalesce(length(pet_type) > 50, false) OR coalesce(length(pet_name) > 50, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE profile_id IS NULL OR user_id IS NULL OR coalesce(length(pet_type) > 50, false) OR coalesce(length(pet_name) > 50, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (profile_id IS NULL OR user_id IS NULL OR coalesce(length(pet_type) > 50, false) OR coalesce(length(pet_name) > 50, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY profile_id) AS v FROM (SELECT profile_id, user_id, has_pet_profile, pet_type, pet_name, updated_at, count(*) AS c FROM user_profiles GROUP BY ALL))
UNION ALL
SELECT 'listings' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (listing_id IS NULL OR seller_id IS NULL OR category_id IS NULL OR city_id IS NULL OR title IS NULL OR coalesce(length(title) > 200, false) OR coalesce(length(description) > 1000, false) OR created_at IS NULL OR coalesce(length(status) > 20, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE listing_id IS NULL OR seller_id IS NULL OR category_id IS NULL OR city_id IS NULL OR title IS NULL OR coalesce(length(title) > 200, false) OR coalesce(length(description) > 1000, false) OR created_at IS NULL OR coalesce(length(status) > 20, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (listing_id IS NULL OR seller_id IS NULL OR category_id IS NULL OR city_id IS NULL OR title IS NULL OR coalesce(length(title) > 200, false) OR coalesce(length(description) > 1000, false) OR created_at IS NULL OR coalesce(length(status) > 20, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY listing_id) AS v FROM (SELECT listing_id, seller_id, category_id, city_id, title, description, price, created_at, status, view_count, count(*) AS c FROM listings GROUP BY ALL))
UNION ALL
SELECT 'listing_promotions' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (promo_id IS NULL OR listing_id IS NULL OR coalesce(length(promo_type) > 50, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE promo_id IS NULL OR listing_id IS NULL OR coalesce(length(promo_type) > 50, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (promo_id IS NULL OR listing_id IS NULL OR coalesce(length(promo_type) > 50, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY promo_id) AS v FROM (SELECT promo_id, listing_id, promo_type, amount_paid, purchased_at, count(*) AS c FROM listing_promotions GROUP BY ALL))
UNION ALL
SELECT 'view_bookings' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (booking_id IS NULL OR listing_id IS NULL OR buyer_id IS NULL OR coalesce(length(status) > 20, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE booking_id IS NULL OR listing_id IS NULL OR buyer_id IS NULL OR coalesce(length(status) > 20, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (booking_id IS NULL OR listing_id IS NULL OR buyer_id IS NULL OR coalesce(length(status) > 20, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS v FROM (SELECT booking_id, listing_id, buyer_id, booking_fee, booked_at, status, count(*) AS c FROM view_bookings GROUP BY ALL))
UNION ALL
SELECT 'deals' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (deal_id IS NULL OR booking_id IS NULL OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE deal_id IS NULL OR booking_id IS NULL OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (deal_id IS NULL OR booking_id IS NULL OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY deal_id) AS v FROM (SELECT deal_id, booking_id, deal_amount, closed_at, count(*) AS c FROM deals GROUP BY ALL))
UNION ALL
SELECT 'partner_discounts' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (discount_id IS NULL OR user_id IS NULL OR coalesce(length(partner_name) > 100, false) OR coalesce(length(discount_code) > 50, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE discount_id IS NULL OR user_id IS NULL OR coalesce(length(partner_name) > 100, false) OR coalesce(length(discount_code) > 50, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (discount_id IS NULL OR user_id IS NULL OR coalesce(length(partner_name) > 100, false) OR coalesce(length(discount_code) > 50, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY discount_id) AS v FROM (SELECT discount_id, user_id, partner_name, discount_code, used_at, count(*) AS c FROM partner_discounts GROUP BY ALL))
UNION ALL
SELECT 'clickstream_events' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR coalesce(length(event_type) > 50, false) OR timestamp IS NULL OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR coalesce(length(event_type) > 50, false) OR timestamp IS NULL OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR coalesce(length(event_type) > 50, false) OR timestamp IS NULL OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS v FROM (SELECT event_id, user_id, event_type, timestamp, count(*) AS c FROM clickstream_events GROUP BY ALL))
UNION ALL
SELECT 'listing_moderation_logs' AS table_name, sum(c)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT (log_id IS NULL OR listing_id IS NULL OR coalesce(length(flag_reason) > 50, false) OR v > 1)) AS rows_loaded,
       coalesce(sum(c) FILTER (WHERE log_id IS NULL OR listing_id IS NULL OR coalesce(length(flag_reason) > 50, false) OR v > 1), 0)::BIGINT AS rows_rejected,
       coalesce(sum(c - 1) FILTER (WHERE NOT (log_id IS NULL OR listing_id IS NULL OR coalesce(length(flag_reason) > 50, false) OR v > 1)), 0)::BIGINT AS copies_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY log_id) AS v FROM (SELECT log_id, listing_id, flag_reason, flagged_at, resolved, count(*) AS c FROM listing_moderation_logs GROUP BY ALL))
