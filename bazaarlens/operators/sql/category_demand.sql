-- Demand per category name.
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
