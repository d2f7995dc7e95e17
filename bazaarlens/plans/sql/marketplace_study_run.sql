-- Rows written per result set of the whole study.
SELECT 'listing_deal_fact' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT l.listing_id, l.seller_id, l.category_id, l.city_id, l.title, l.description, l.price, l.created_at, l.status, l.view_count,
       b.booking_id, b.buyer_id, b.status AS booking_status, d.deal_id, d.deal_amount, d.closed_at,
       u.country, c.city_name, p.amount_paid
FROM listings l
LEFT JOIN view_bookings b ON b.listing_id = l.listing_id
LEFT JOIN deals d ON d.booking_id = b.booking_id
LEFT JOIN users u ON u.user_id = l.seller_id
LEFT JOIN cities c ON c.city_id = l.city_id
LEFT JOIN listing_promotions p ON p.listing_id = l.listing_id
)
UNION ALL
SELECT 'join_fanout_check' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH f AS (
  SELECT l.listing_id FROM listings l
  LEFT JOIN view_bookings b ON b.listing_id = l.listing_id LEFT JOIN deals d ON d.booking_id = b.booking_id
  LEFT JOIN users u ON u.user_id = l.seller_id LEFT JOIN cities c ON c.city_id = l.city_id
  LEFT JOIN listing_promotions p ON p.listing_id = l.listing_id),
n AS (SELECT listing_id, count(*) AS n FROM f GROUP BY listing_id)
SELECT (SELECT count(*) FROM listings) AS listings, (SELECT count(*) FROM f) AS fact_rows,
       (SELECT count(*) FROM f) - (SELECT count(*) FROM listings) AS extra_rows,
       (SELECT count(*) FROM n WHERE n > 1) AS fanned_listings,
       (SELECT count(*) FROM f) = (SELECT count(*) FROM listings) AS ok
)
UNION ALL
SELECT 'user_journey' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT u.user_id, u.country,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS registered,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS profile_created,
       (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS discount_used
FROM users u
)
UNION ALL
SELECT 'registration_audit' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH r AS (SELECT user_id, count(DISTINCT event_id) AS regs FROM clickstream_events WHERE event_type = 'user_registered' GROUP BY user_id),
u AS (SELECT count(*) AS users, count(r.regs) AS registered, count(*) FILTER (WHERE r.regs >= 2) AS multiple_registrations
      FROM users LEFT JOIN r USING (user_id))
SELECT users, registered, users - registered AS missing_registration, multiple_registrations,
       (SELECT count(DISTINCT event_id) FROM clickstream_events WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user_events
FROM u
)
UNION ALL
SELECT 'onboarding_funnel' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH j AS (
  SELECT u.user_id, u.country,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u),
s AS (SELECT country, sum(r)::BIGINT AS registered, sum(p)::BIGINT AS profile_created, sum(d)::BIGINT AS discount_used FROM j GROUP BY country)
SELECT country, registered, profile_created, discount_used,
       round_even(100.0 * profile_created / nullif(registered, 0) * 100, 0) / 100 AS pct_profile_of_registered,
       round_even(100.0 * discount_used / nullif(profile_created, 0) * 100, 0) / 100 AS pct_discount_of_profile,
       round_even(100.0 * discount_used / nullif(registered, 0) * 100, 0) / 100 AS pct_discount_of_registered
FROM s
)
UNION ALL
SELECT 'funnel_long' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH j AS (
  SELECT u.user_id, u.country,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'user_registered'))::INT AS r,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p,
         (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'partner_discount_used'))::INT AS d
  FROM users u)
SELECT country, 1 AS step_no, 'registered' AS step, sum(r)::BIGINT AS users FROM j GROUP BY country
UNION ALL SELECT country, 2, 'profile_created', sum(p)::BIGINT FROM j GROUP BY country
UNION ALL SELECT country, 3, 'discount_used', sum(d)::BIGINT FROM j GROUP BY country
)
UNION ALL
SELECT 'onboarding_ztest' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH j AS (SELECT u.country, (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p FROM users u),
c AS (SELECT count(*) FILTER (WHERE country = 'UA') AS n_a, coalesce(sum(p) FILTER (WHERE country = 'UA'), 0)::BIGINT AS x_a,
             count(*) FILTER (WHERE country = 'PL') AS n_b, coalesce(sum(p) FILTER (WHERE country = 'PL'), 0)::BIGINT AS x_b FROM j),
z AS (SELECT *, x_a / nullif(n_a, 0) AS p_a, x_b / nullif(n_b, 0) AS p_b, (x_a + x_b) / nullif(n_a + n_b, 0) AS p FROM c)
SELECT 'UA' AS group_a, 'PL' AS group_b, n_a, x_a, n_b, x_b, p_a, p_b,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN (p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b)) END AS z,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN abs((p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b))) > 1.96 END AS significant
FROM z
)
UNION ALL
SELECT 'discount_by_pet_type' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT pet_type, count(*) AS profiles,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM partner_discounts)) AS discounts,
       round_even(100.0 * count(*) FILTER (WHERE user_id IN (SELECT user_id FROM partner_discounts)) / count(*) * 100, 0) / 100 AS pct_discount
FROM user_profiles WHERE has_pet_profile = true AND pet_type IS NOT NULL GROUP BY pet_type
)
UNION ALL
SELECT 'activity_by_profile' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT has_pet_profile, count(*) AS profiles,
       round_even(count(*) FILTER (WHERE user_id IN (SELECT buyer_id FROM view_bookings)) / count(*) * 10000, 0) / 10000 AS buyer_share,
       round_even(count(*) FILTER (WHERE user_id IN (SELECT seller_id FROM listings)) / count(*) * 10000, 0) / 10000 AS seller_share
FROM user_profiles WHERE has_pet_profile IS NOT NULL GROUP BY has_pet_profile
)
UNION ALL
SELECT 'demand_funnel' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH c AS (
  SELECT 1 AS step_no, 'all_listings' AS step, (SELECT count(DISTINCT listing_id) FROM listings) AS count
  UNION ALL SELECT 2, 'active', (SELECT count(DISTINCT listing_id) FROM listings WHERE status = 'active')
  UNION ALL SELECT 3, 'active_with_views', (SELECT count(DISTINCT listing_id) FROM listings WHERE status = 'active' AND view_count > 0)
  UNION ALL SELECT 4, 'bookings', (SELECT count(DISTINCT booking_id) FROM view_bookings)
  UNION ALL SELECT 5, 'confirmed_bookings', (SELECT count(DISTINCT booking_id) FROM view_bookings WHERE status = 'confirmed')
  UNION ALL SELECT 6, 'deals', (SELECT count(DISTINCT deal_id) FROM deals))
SELECT step_no::INT AS step_no, step, count,
       round_even(100.0 * count / nullif(lag(count) OVER (ORDER BY step_no), 0) * 100, 0) / 100 AS pct_of_previous,
       round_even(100.0 * count / nullif(first_value(count) OVER (ORDER BY step_no), 0) * 100, 0) / 100 AS pct_of_first
FROM c
)
UNION ALL
SELECT 'booking_outcomes' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH b AS (SELECT count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
                  count(*) FILTER (WHERE status = 'confirmed') AS confirmed FROM view_bookings),
d AS (SELECT count(*) AS deals FROM deals)
SELECT bookings, cancelled, confirmed, deals,
       round_even(100.0 * cancelled / nullif(bookings, 0) * 100, 0) / 100 AS cancel_rate_pct,
       round_even(100.0 * deals / nullif(confirmed, 0) * 100, 0) / 100 AS deals_per_confirmed_pct
FROM b, d
)
UNION ALL
SELECT 'promotion_effect' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH paid AS (SELECT DISTINCT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL),
b AS (SELECT listing_id, count(*) AS bookings FROM view_bookings GROUP BY listing_id),
d AS (SELECT b.listing_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
l AS (
  SELECT CASE WHEN paid.listing_id IS NOT NULL THEN 'paid' ELSE 'unpaid' END AS promotion, l.view_count,
         coalesce(b.bookings, 0) AS bookings, coalesce(d.deals, 0) AS deals
  FROM listings l LEFT JOIN paid USING (listing_id) LEFT JOIN b USING (listing_id) LEFT JOIN d USING (listing_id)),
g AS (SELECT * FROM (VALUES ('paid'), ('unpaid')) v(promotion)),
a AS (
  SELECT g.promotion, count(l.promotion) AS listings, avg(l.view_count) AS mv,
         coalesce(sum(l.bookings), 0)::BIGINT AS bookings, coalesce(sum(l.deals), 0)::BIGINT AS deals
  FROM g LEFT JOIN l USING (promotion) GROUP BY g.promotion)
SELECT promotion, listings, round_even(mv * 10, 0) / 10 AS mean_views, bookings, deals,
       round_even(100.0 * bookings / nullif(listings, 0) * 100, 0) / 100 AS pct_booked,
       round_even(100.0 * deals / nullif(listings, 0) * 100, 0) / 100 AS pct_deals
FROM a
)
UNION ALL
SELECT 'category_demand' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH b AS (SELECT listing_id, count(*) AS bookings FROM view_bookings GROUP BY listing_id),
d AS (SELECT b.listing_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
a AS (
  SELECT c.category_name, count(*) AS listings, coalesce(sum(b.bookings), 0)::BIGINT AS bookings,
         coalesce(sum(d.deals), 0)::BIGINT AS deals, avg(l.price::DOUBLE) AS mp
  FROM listings l JOIN categories c USING (category_id) LEFT JOIN b USING (listing_id) LEFT JOIN d USING (listing_id)
  GROUP BY c.category_name)
SELECT category_name, listings, bookings, deals, round_even(mp * 100, 0) / 100 AS mean_price,
       round_even(100.0 * deals / nullif(listings, 0) * 100, 0) / 100 AS pct_deals
FROM a
)
UNION ALL
SELECT 'market_comparison' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH b AS (SELECT listing_id, count(*) AS bookings FROM view_bookings GROUP BY listing_id),
d AS (SELECT b.listing_id, count(*) AS deals, sum(d.deal_amount) AS gmv FROM deals d JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
a AS (SELECT u.country, count(*) AS listings, coalesce(sum(b.bookings), 0)::BIGINT AS bookings, coalesce(sum(d.deals), 0)::BIGINT AS deals,
             coalesce(sum(d.gmv), 0)::DECIMAL(20,2) AS gmv
      FROM listings l JOIN users u ON u.user_id = l.seller_id LEFT JOIN b USING (listing_id) LEFT JOIN d USING (listing_id) GROUP BY u.country),
n AS (SELECT country, count(*) AS users FROM users GROUP BY country)
SELECT a.country, a.listings, a.bookings, a.deals, a.gmv, coalesce(n.users, 0) AS users,
       round_even(a.listings / nullif(n.users, 0) * 100, 0) / 100 AS listings_per_user,
       round_even(100.0 * a.deals / nullif(a.listings, 0) * 100, 0) / 100 AS pct_deals,
       round_even(a.gmv::DOUBLE / nullif(a.deals, 0) * 100, 0) / 100 AS average_check,
       round_even(a.gmv::DOUBLE / nullif(n.users, 0) * 100, 0) / 100 AS gmv_per_user
FROM a LEFT JOIN n USING (country)
)
UNION ALL
SELECT 'gmv_per_user' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH s AS (SELECT l.seller_id AS user_id, sum(d.deal_amount) AS gmv
           FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.seller_id)
SELECT u.user_id, u.country, coalesce(s.gmv, 0)::DECIMAL(20,2) AS gmv FROM users u LEFT JOIN s USING (user_id)
)
UNION ALL
SELECT 'bootstrap_interval' AS result_name, CASE WHEN (SELECT count(*) FROM users WHERE country = 'UA') > 0
  AND (SELECT count(*) FROM users WHERE country = 'PL') > 0 THEN 1 ELSE 0 END::BIGINT AS row_count
UNION ALL
SELECT 'deal_amount_histogram' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH v AS (SELECT deal_amount::DOUBLE AS v FROM deals WHERE deal_amount IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
k AS (SELECT CASE WHEN s.hi > s.lo THEN least(floor((v.v - s.lo) / ((s.hi - s.lo) / 10)) + 1, 10) ELSE 1 END AS bin FROM v, s),
bins AS (SELECT unnest(range(1, CASE WHEN hi > lo THEN 11 ELSE 2 END)) AS bin, lo, hi FROM s WHERE n > 0)
SELECT bins.bin::INT AS bin,
       CASE WHEN hi > lo THEN lo + (bins.bin - 1) * (hi - lo) / 10 ELSE lo END AS lower,
       CASE WHEN hi > lo THEN CASE WHEN bins.bin = 10 THEN hi ELSE lo + bins.bin * (hi - lo) / 10 END ELSE lo END AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin) AS deals
FROM bins
)
UNION ALL
SELECT 'revenue_sources' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT 'promotions' AS source, coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS amount, true AS is_revenue FROM listing_promotions
UNION ALL SELECT 'booking_fees', coalesce(sum(booking_fee), 0)::DECIMAL(20,2), true FROM view_bookings
UNION ALL SELECT 'gmv', coalesce(sum(deal_amount), 0)::DECIMAL(20,2), false FROM deals
)
UNION ALL
SELECT 'take_rate' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH p AS (SELECT coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS promotions FROM listing_promotions),
f AS (SELECT coalesce(sum(booking_fee), 0)::DECIMAL(20,2) AS booking_fees FROM view_bookings),
g AS (SELECT coalesce(sum(deal_amount), 0)::DECIMAL(20,2) AS gmv FROM deals)
SELECT promotions, booking_fees, gmv,
       round_even(100.0 * (promotions + booking_fees)::DOUBLE / nullif(gmv::DOUBLE, 0) * 100, 0) / 100 AS take_rate_pct
FROM p, f, g
)
UNION ALL
SELECT 'deal_price_correlation' AS result_name, count(*)::BIGINT AS row_count FROM (
WITH p AS (SELECT d.deal_amount::DOUBLE AS x, l.price::DOUBLE AS y FROM deals d JOIN view_bookings b USING (booking_id)
           JOIN listings l ON l.listing_id = b.listing_id WHERE d.deal_amount IS NOT NULL AND l.price IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p
)
UNION ALL
SELECT 'chronology_check' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT count(d.closed_at) AS deals_checked, count(*) FILTER (WHERE d.closed_at < l.created_at) AS deals_before_listing
FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id
)
UNION ALL
SELECT 'deals_on_cancelled' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT count(*) FILTER (WHERE b.booking_id IS NOT NULL AND b.status = 'cancelled') AS deals_on_cancelled,
       count(*) FILTER (WHERE b.booking_id IS NOT NULL AND (b.status IS NULL OR b.status NOT IN ('confirmed', 'cancelled'))) AS deals_on_other_status,
       count(*) FILTER (WHERE b.booking_id IS NULL) AS deals_without_booking
FROM deals d LEFT JOIN view_bookings b USING (booking_id)
)
UNION ALL
SELECT 'event_types' AS result_name, count(*)::BIGINT AS row_count FROM (
SELECT event_type, count(*) AS events FROM clickstream_events GROUP BY event_type
)
