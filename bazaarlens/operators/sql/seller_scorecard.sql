-- Per seller: catalog size and health, bookings, deals, GMV, complaints and copies.
WITH n AS (
  SELECT *, trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings),
k AS (SELECT title_norm, arg_min(listing_id, (created_at, listing_id)) AS kept FROM n GROUP BY title_norm),
b AS (SELECT listing_id, count(*) AS bookings FROM view_bookings GROUP BY listing_id),
d AS (SELECT b.listing_id, count(*) AS deals, sum(d.deal_amount) AS gmv FROM deals d JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
m AS (SELECT listing_id, count(*) AS complaints, count(*) FILTER (WHERE resolved = false) AS open_c FROM listing_moderation_logs GROUP BY listing_id)
SELECT n.seller_id, count(*) AS listings, count(*) FILTER (WHERE n.status = 'active') AS active_listings,
       count(*) FILTER (WHERE b.bookings > 0) AS booked_listings, coalesce(sum(d.deals), 0)::BIGINT AS deals,
       coalesce(sum(d.gmv), 0)::DECIMAL(20,2) AS gmv, coalesce(sum(m.complaints), 0)::BIGINT AS complaints,
       coalesce(sum(m.open_c), 0)::BIGINT AS open_complaints, count(*) FILTER (WHERE n.listing_id <> k.kept) AS copies
FROM n JOIN k USING (title_norm) LEFT JOIN b USING (listing_id) LEFT JOIN d USING (listing_id) LEFT JOIN m USING (listing_id)
GROUP BY n.seller_id
