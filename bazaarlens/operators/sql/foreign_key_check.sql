-- Child rows and distinct values of each foreign key with no parent row.
SELECT 'users.city_id' AS child, 'cities.city_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT city_id) FILTER (WHERE city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)) AS orphan_keys
FROM users WHERE city_id IS NOT NULL
UNION ALL
SELECT 'listings.city_id' AS child, 'cities.city_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT city_id) FILTER (WHERE city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)) AS orphan_keys
FROM listings WHERE city_id IS NOT NULL
UNION ALL
SELECT 'listings.category_id' AS child, 'categories.category_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT category_id) FILTER (WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) AS orphan_keys
FROM listings WHERE category_id IS NOT NULL
UNION ALL
SELECT 'user_profiles.user_id' AS child, 'users.user_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_keys
FROM user_profiles WHERE user_id IS NOT NULL
UNION ALL
SELECT 'listings.seller_id' AS child, 'users.user_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE seller_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT seller_id) FILTER (WHERE seller_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_keys
FROM listings WHERE seller_id IS NOT NULL
UNION ALL
SELECT 'view_bookings.buyer_id' AS child, 'users.user_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE buyer_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT buyer_id) FILTER (WHERE buyer_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_keys
FROM view_bookings WHERE buyer_id IS NOT NULL
UNION ALL
SELECT 'partner_discounts.user_id' AS child, 'users.user_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_keys
FROM partner_discounts WHERE user_id IS NOT NULL
UNION ALL
SELECT 'clickstream_events.user_id' AS child, 'users.user_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_keys
FROM clickstream_events WHERE user_id IS NOT NULL
UNION ALL
SELECT 'listing_promotions.listing_id' AS child, 'listings.listing_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT listing_id) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_keys
FROM listing_promotions WHERE listing_id IS NOT NULL
UNION ALL
SELECT 'view_bookings.listing_id' AS child, 'listings.listing_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT listing_id) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_keys
FROM view_bookings WHERE listing_id IS NOT NULL
UNION ALL
SELECT 'listing_moderation_logs.listing_id' AS child, 'listings.listing_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT listing_id) FILTER (WHERE listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS orphan_keys
FROM listing_moderation_logs WHERE listing_id IS NOT NULL
UNION ALL
SELECT 'deals.booking_id' AS child, 'view_bookings.booking_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE booking_id NOT IN (SELECT booking_id FROM view_bookings WHERE booking_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT booking_id) FILTER (WHERE booking_id NOT IN (SELECT booking_id FROM view_bookings WHERE booking_id IS NOT NULL)) AS orphan_keys
FROM deals WHERE booking_id IS NOT NULL
