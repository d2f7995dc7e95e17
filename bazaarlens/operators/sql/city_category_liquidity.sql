-- Listings, deals and liquidity per city and category.
WITH d AS (SELECT b.listing_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
a AS (SELECT l.city_id, l.category_id, count(*) AS listings, coalesce(sum(d.deals), 0)::BIGINT AS deals
      FROM listings l LEFT JOIN d USING (listing_id) GROUP BY l.city_id, l.category_id)
SELECT a.city_id, a.category_id, c.city_name, k.category_name, a.listings, a.deals,
       round_even(100.0 * a.deals / nullif(a.listings, 0) * 100, 0) / 100 AS liquidity_pct
FROM a LEFT JOIN cities c USING (city_id) LEFT JOIN categories k USING (category_id)
