-- Hours from booking to deal close per seller country and category.
WITH t AS (
  SELECT u.country, c.category_name, (epoch_us(d.closed_at) - epoch_us(b.booked_at)) / 3.6e9 AS hours
  FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id
  JOIN users u ON u.user_id = l.seller_id JOIN categories c ON c.category_id = l.category_id
  WHERE d.closed_at IS NOT NULL AND b.booked_at IS NOT NULL)
SELECT country, category_name, count(*) AS deals, min(hours) AS min_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM t GROUP BY country, category_name
