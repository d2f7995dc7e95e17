-- Paid-promoted against unpromoted listings.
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
