-- Every cancelled booking against every open listing of its category and city, by price difference.
WITH o AS (
  SELECT * FROM listings l WHERE status = 'active' AND price IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM view_bookings b WHERE b.listing_id = l.listing_id
    AND (b.status = 'confirmed' OR b.booking_id IN (SELECT booking_id FROM deals WHERE booking_id IS NOT NULL)))),
r AS (
  SELECT b.booking_id, b.buyer_id, o.listing_id, o.price - l.price AS price_difference,
         row_number() OVER (PARTITION BY b.booking_id ORDER BY abs(o.price - l.price), o.listing_id) AS rank
  FROM view_bookings b JOIN listings l USING (listing_id)
  JOIN o ON o.category_id = l.category_id AND o.city_id = l.city_id AND o.listing_id <> l.listing_id AND o.seller_id <> b.buyer_id
  WHERE b.status = 'cancelled' AND l.price IS NOT NULL)
SELECT booking_id, rank::int AS rank, buyer_id, listing_id, price_difference FROM r WHERE rank <= 5
