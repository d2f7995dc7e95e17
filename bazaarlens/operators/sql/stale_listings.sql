-- Active listings nobody booked, created more than 14 days before the newest listing.
WITH a AS (SELECT max(created_at) AS as_of FROM listings)
SELECT l.listing_id, l.seller_id, l.created_at, (epoch_us(a.as_of) - epoch_us(l.created_at)) / 8.64e10 AS days_listed
FROM listings l, a
WHERE l.status = 'active' AND l.created_at < a.as_of - INTERVAL 14 DAY
  AND NOT EXISTS (SELECT 1 FROM view_bookings b WHERE b.listing_id = l.listing_id)
