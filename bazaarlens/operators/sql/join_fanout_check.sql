-- Listings before and after building the listing fact.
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
