-- Days from listing creation to booking per seller country.
WITH t AS (
  SELECT u.country, (epoch_us(b.booked_at) - epoch_us(l.created_at)) / 8.64e10 AS days
  FROM view_bookings b JOIN listings l USING (listing_id) JOIN users u ON u.user_id = l.seller_id
  WHERE b.booked_at IS NOT NULL)
SELECT country, count(*) AS bookings, min(days) AS min_days, median(days) AS median_days, max(days) AS max_days
FROM t GROUP BY country
