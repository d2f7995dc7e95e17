-- Violations of NOT NULL, string length and decimal precision, one row per declared constraint.
SELECT 'cities' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE city_id IS NULL) AS violations FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE city_name IS NULL) AS violations FROM cities
UNION ALL
SELECT 'cities', 'city_name', 'max_length', 50, count(*) FILTER (WHERE length(city_name) > 50) FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'country' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE country IS NULL) AS violations FROM cities
UNION ALL
SELECT 'cities', 'country', 'max_length', 10, count(*) FILTER (WHERE length(country) > 10) FROM cities
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE category_id IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE category_name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories', 'category_name', 'max_length', 100, count(*) FILTER (WHERE length(category_name) > 100) FROM categories
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'registered_at' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE registered_at IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'country' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE country IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'country', 'max_length', 10, count(*) FILTER (WHERE length(country) > 10) FROM users
UNION ALL
SELECT 'users' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE city_id IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'email', 'max_length', 100, count(*) FILTER (WHERE length(email) > 100) FROM users
UNION ALL
SELECT 'user_profiles' AS table_name, 'profile_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE profile_id IS NULL) AS violations FROM user_profiles
UNION ALL
SELECT 'user_profiles' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM user_profiles
UNION ALL
SELECT 'user_profiles', 'pet_type', 'max_length', 50, count(*) FILTER (WHERE length(pet_type) > 50) FROM user_profiles
UNION ALL
SELECT 'user_profiles', 'pet_name', 'max_length', 50, count(*) FILTER (WHERE length(pet_name) > 50) FROM user_profiles
UNION ALL
SELECT 'listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE listing_id IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'seller_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE seller_id IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE category_id IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE city_id IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'title' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE title IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings', 'title', 'max_length', 200, count(*) FILTER (WHERE length(title) > 200) FROM listings
UNION ALL
SELECT 'listings', 'description', 'max_length', 1000, count(*) FILTER (WHERE length(description) > 1000) FROM listings
UNION ALL
SELECT 'listings' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE created_at IS NULL) AS violations FROM listings
UNION ALL
SELECT 'listings', 'status', 'max_length', 20, count(*) FILTER (WHERE length(status) > 20) FROM listings
UNION ALL
SELECT 'listing_promotions' AS table_name, 'promo_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE promo_id IS NULL) AS violations FROM listing_promotions
UNION ALL
SELECT 'listing_promotions' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE listing_id IS NULL) AS violations FROM listing_promotions
UNION ALL
SELECT 'listing_promotions', 'promo_type', 'max_length', 50, count(*) FILTER (WHERE length(promo_type) > 50) FROM listing_promotions
UNION ALL
SELECT 'view_bookings' AS table_name, 'booking_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE booking_id IS NULL) AS violations FROM view_bookings
UNION ALL
SELECT 'view_bookings' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE listing_id IS NULL) AS violations FROM view_bookings
UNION ALL
SELECT 'view_bookings' AS table_name, 'buyer_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE buyer_id IS NULL) AS violations FROM view_bookings
UNION ALL
SELECT 'view_bookings', 'status', 'max_length', 20, count(*) FILTER (WHERE length(status) > 20) FROM view_bookings
UNION ALL
SELECT 'deals' AS table_name, 'deal_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE deal_id IS NULL) AS violations FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'booking_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE booking_id IS NULL) AS violations FROM deals
UNION ALL
SELECT 'partner_discounts' AS table_name, 'discount_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE discount_id IS NULL) AS violations FROM partner_discounts
UNION ALL
SELECT 'partner_discounts' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM partner_discounts
UNION ALL
SELECT 'partner_discounts', 'partner_name', 'max_length', 100, count(*) FILTER (WHERE length(partner_name) > 100) FROM partner_discounts
UNION ALL
SELECT 'partner_discounts', 'discount_code', 'max_length', 50, count(*) FILTER (WHERE length(discount_code) > 50) FROM partner_discounts
UNION ALL
SELECT 'clickstream_events' AS table_name, 'event_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE event_id IS NULL) AS violations FROM clickstream_events
UNION ALL
SELECT 'clickstream_events' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE user_id IS NULL) AS violations FROM clickstream_events
UNION ALL
SELECT 'clickstream_events' AS table_name, 'event_type' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE event_type IS NULL) AS violations FROM clickstream_events
UNION ALL
SELECT 'clickstream_events', 'event_type', 'max_length', 50, count(*) FILTER (WHERE length(event_type) > 50) FROM clickstream_events
UNION ALL
SELECT 'clickstream_events' AS table_name, 'timestamp' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE timestamp IS NULL) AS violations FROM clickstream_events
UNION ALL
SELECT 'listing_moderation_logs' AS table_name, 'log_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE log_id IS NULL) AS violations FROM listing_moderation_logs
UNION ALL
SELECT 'listing_moderation_logs' AS table_name, 'listing_id' AS column_name, 'not_null' AS rule, NULL::INT AS "limit", count(*) FILTER (WHERE listing_id IS NULL) AS violations FROM listing_moderation_logs
UNION ALL
SELECT 'listing_moderation_logs', 'flag_reason', 'max_length', 50, count(*) FILTER (WHERE length(flag_reason) > 50) FROM listing_moderation_logs
UNION ALL
SELECT 'listings', 'price', 'decimal_precision', 10, count(*) FILTER (WHERE price IS NOT NULL AND (abs(price::DECIMAL(38,10)) >= 100000000 OR price::DECIMAL(38,10) <> round(price::DECIMAL(38,10), 2))) FROM listings
UNION ALL
SELECT 'listing_promotions', 'amount_paid', 'decimal_precision', 10, count(*) FILTER (WHERE amount_paid IS NOT NULL AND (abs(amount_paid::DECIMAL(38,10)) >= 100000000 OR amount_paid::DECIMAL(38,10) <> round(amount_paid::DECIMAL(38,10), 2))) FROM listing_promotions
UNION ALL
SELECT 'view_bookings', 'booking_fee', 'decimal_precision', 10, count(*) FILTER (WHERE booking_fee IS NOT NULL AND (abs(booking_fee::DECIMAL(38,10)) >= 100000000 OR booking_fee::DECIMAL(38,10) <> round(booking_fee::DECIMAL(38,10), 2))) FROM view_bookings
UNION ALL
SELECT 'deals', 'deal_amount', 'decimal_precision', 10, count(*) FILTER (WHERE deal_amount IS NOT NULL AND (abs(deal_amount::DECIMAL(38,10)) >= 100000000 OR deal_amount::DECIMAL(38,10) <> round(deal_amount::DECIMAL(38,10), 2))) FROM deals
