-- Per city: users, listings, dead share, deals, liquidity and median days to deal.
WITH u AS (SELECT city_id, count(*) AS users FROM users GROUP BY city_id),
l AS (SELECT city_id, count(*) AS listings,
             count(*) FILTER (WHERE status = 'inactive' OR (status = 'active' AND view_count = 0)) AS dead FROM listings GROUP BY city_id),
dl AS (SELECT l.city_id, d.closed_at, l.created_at FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id),
d AS (SELECT city_id, count(*) AS deals,
             median((epoch_us(closed_at) - epoch_us(created_at)) / 8.64e10) FILTER (WHERE closed_at IS NOT NULL) AS median_days_to_deal
      FROM dl GROUP BY city_id)
SELECT c.city_id, c.city_name, c.country, coalesce(u.users, 0) AS users, coalesce(l.listings, 0) AS listings,
       coalesce(l.dead, 0) AS dead, round_even(100.0 * l.dead / nullif(l.listings, 0) * 100, 0) / 100 AS dead_pct,
       coalesce(d.deals, 0) AS deals, round_even(100.0 * coalesce(d.deals, 0) / nullif(l.listings, 0) * 100, 0) / 100 AS liquidity_pct,
       d.median_days_to_deal
FROM cities c LEFT JOIN u USING (city_id) LEFT JOIN l USING (city_id) LEFT JOIN d USING (city_id)
