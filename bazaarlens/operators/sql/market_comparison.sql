-- Per seller country: listings, bookings, deals, GMV, users and ratios.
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
