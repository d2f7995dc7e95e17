-- Booking cancellation rate per seller country and category.
SELECT u.country, c.category_name, count(*) AS bookings, count(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
       round_even(100.0 * count(*) FILTER (WHERE b.status = 'cancelled') / count(*) * 100, 0) / 100 AS cancel_pct
FROM view_bookings b JOIN listings l USING (listing_id) JOIN users u ON u.user_id = l.seller_id
JOIN categories c ON c.category_id = l.category_id
GROUP BY u.country, c.category_name
