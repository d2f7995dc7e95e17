-- Each user's GMV as a seller, zero for users who sold nothing.
WITH s AS (SELECT l.seller_id AS user_id, sum(d.deal_amount) AS gmv
           FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.seller_id)
SELECT u.user_id, u.country, coalesce(s.gmv, 0)::DECIMAL(20,2) AS gmv FROM users u LEFT JOIN s USING (user_id)
