-- One row per listing with children aggregated to listing grain.
WITH b AS (SELECT listing_id, count(*) AS bookings, count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
                  count(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM view_bookings GROUP BY listing_id),
d AS (SELECT b.listing_id, count(*) AS deals, sum(d.deal_amount) AS gmv FROM deals d JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
p AS (SELECT listing_id, count(*) AS promotions, sum(amount_paid) AS promo_paid FROM listing_promotions GROUP BY listing_id),
m AS (SELECT listing_id, count(*) AS complaints, count(*) FILTER (WHERE resolved = false) AS open_c FROM listing_moderation_logs GROUP BY listing_id)
SELECT l.listing_id, l.seller_id, u.country, c.city_name, l.category_id, l.status, l.view_count,
       coalesce(b.bookings, 0) AS bookings, coalesce(b.confirmed, 0) AS confirmed, coalesce(b.cancelled, 0) AS cancelled,
       coalesce(d.deals, 0) AS deals, coalesce(d.gmv, 0)::DECIMAL(20,2) AS gmv,
       coalesce(p.promotions, 0) AS promotions, coalesce(p.promo_paid, 0)::DECIMAL(20,2) AS promo_paid,
       coalesce(m.complaints, 0) AS complaints, coalesce(m.open_c, 0) AS open_complaints
FROM listings l LEFT JOIN b USING (listing_id) LEFT JOIN d USING (listing_id) LEFT JOIN p USING (listing_id)
LEFT JOIN m USING (listing_id) LEFT JOIN users u ON u.user_id = l.seller_id LEFT JOIN cities c ON c.city_id = l.city_id
