-- Per buyer: bookings by status, deals, spend, sellers and self-bookings.
WITH d AS (SELECT booking_id, count(*) AS deals, sum(deal_amount) AS spend FROM deals GROUP BY booking_id)
SELECT b.buyer_id, count(*) AS bookings,
       count(*) FILTER (WHERE b.status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
       coalesce(sum(d.deals), 0)::BIGINT AS deals, coalesce(sum(d.spend), 0)::DECIMAL(20,2) AS spend,
       count(DISTINCT l.seller_id) AS sellers,
       count(*) FILTER (WHERE l.seller_id = b.buyer_id) AS self_bookings
FROM view_bookings b LEFT JOIN d USING (booking_id) LEFT JOIN listings l USING (listing_id)
GROUP BY b.buyer_id
