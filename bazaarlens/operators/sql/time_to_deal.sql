-- Days from listing creation to deal close per seller country.
WITH t AS (
  SELECT u.country, (epoch_us(d.closed_at) - epoch_us(l.created_at)) / 8.64e10 AS days
  FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id
  JOIN users u ON u.user_id = l.seller_id WHERE d.closed_at IS NOT NULL)
SELECT country, count(*) AS deals, min(days) AS min_days, median(days) AS median_days, max(days) AS max_days FROM t GROUP BY country
