-- Daily new users, listings, bookings, fees, deals, GMV and promotion revenue.
WITH u AS (SELECT registered_at::DATE AS day, count(*) AS n FROM users WHERE registered_at IS NOT NULL GROUP BY 1),
l AS (SELECT created_at::DATE AS day, count(*) AS n FROM listings WHERE created_at IS NOT NULL GROUP BY 1),
b AS (SELECT booked_at::DATE AS day, count(*) AS n, sum(booking_fee) AS fees FROM view_bookings WHERE booked_at IS NOT NULL GROUP BY 1),
d AS (SELECT closed_at::DATE AS day, count(*) AS n, sum(deal_amount) AS gmv FROM deals WHERE closed_at IS NOT NULL GROUP BY 1),
p AS (SELECT purchased_at::DATE AS day, sum(amount_paid) AS rev FROM listing_promotions WHERE purchased_at IS NOT NULL GROUP BY 1),
alld AS (SELECT day FROM u UNION SELECT day FROM l UNION SELECT day FROM b UNION SELECT day FROM d UNION SELECT day FROM p),
days AS (SELECT unnest(range((SELECT min(day) FROM alld), (SELECT max(day) FROM alld) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day)
SELECT days.day, coalesce(u.n, 0) AS new_users, coalesce(l.n, 0) AS new_listings, coalesce(b.n, 0) AS bookings,
       coalesce(b.fees, 0)::DECIMAL(20,2) AS fees, coalesce(d.n, 0) AS deals, coalesce(d.gmv, 0)::DECIMAL(20,2) AS gmv,
       coalesce(p.rev, 0)::DECIMAL(20,2) AS promotion_revenue
FROM days LEFT JOIN u USING (day) LEFT JOIN l USING (day) LEFT JOIN b USING (day) LEFT JOIN d USING (day) LEFT JOIN p USING (day)
