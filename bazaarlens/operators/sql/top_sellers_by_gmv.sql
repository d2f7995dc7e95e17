-- The hundred sellers with the largest GMV.
WITH s AS (SELECT l.seller_id AS user_id, count(*) AS deals, sum(d.deal_amount)::DECIMAL(20,2) AS gmv
           FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.seller_id)
SELECT (row_number() OVER (ORDER BY s.gmv DESC, s.user_id))::INT AS rank, s.user_id, u.country, s.gmv, s.deals
FROM s JOIN users u USING (user_id) WHERE s.gmv > 0
ORDER BY s.gmv DESC, s.user_id LIMIT 100
