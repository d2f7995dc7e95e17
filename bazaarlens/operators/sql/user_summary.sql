-- One row per user with pet flag, discount use, selling, buying and tracked events.
WITH lp AS (SELECT user_id, has_pet_profile AS has_pet FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, profile_id DESC) AS rn FROM user_profiles) WHERE rn = 1),
l AS (SELECT seller_id AS user_id, count(*) AS listings FROM listings GROUP BY seller_id),
bm AS (SELECT buyer_id AS user_id, count(*) AS bookings_made FROM view_bookings GROUP BY buyer_id),
s AS (SELECT l.seller_id AS user_id, count(*) AS deals, sum(d.deal_amount) AS gmv
      FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.seller_id),
e AS (SELECT user_id, count(DISTINCT event_id) AS events FROM clickstream_events GROUP BY user_id)
SELECT u.user_id, u.country, u.city_id, lp.has_pet,
       u.user_id IN (SELECT user_id FROM partner_discounts) AS used_discount,
       coalesce(l.listings, 0) AS listings, coalesce(bm.bookings_made, 0) AS bookings_made,
       coalesce(s.deals, 0) AS deals_as_seller, coalesce(s.gmv, 0)::DECIMAL(20,2) AS gmv_as_seller, coalesce(e.events, 0) AS events
FROM users u LEFT JOIN lp USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN bm USING (user_id)
LEFT JOIN s USING (user_id) LEFT JOIN e USING (user_id)
