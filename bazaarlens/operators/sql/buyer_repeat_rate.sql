-- Buyers per country, and those booking again within 30 days of their first booking.
WITH b AS (SELECT booking_id, buyer_id, booked_at FROM view_bookings WHERE booked_at IS NOT NULL),
f AS (SELECT buyer_id, arg_min(booking_id, (booked_at, booking_id)) AS fid, min(booked_at) AS fts FROM b GROUP BY buyer_id),
r AS (SELECT DISTINCT b.buyer_id FROM b JOIN f USING (buyer_id) WHERE b.booking_id <> f.fid AND b.booked_at <= f.fts + INTERVAL 30 DAY)
SELECT u.country, count(*) AS buyers, count(r.buyer_id) AS repeat_buyers,
       round_even(100.0 * count(r.buyer_id) / count(*) * 100, 0) / 100 AS repeat_pct
FROM f JOIN users u ON u.user_id = f.buyer_id LEFT JOIN r USING (buyer_id) GROUP BY u.country
