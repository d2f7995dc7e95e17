-- Best and worst city by liquidity among cities with listings.
WITH l AS (SELECT city_id, count(*) AS listings FROM listings GROUP BY city_id),
d AS (SELECT l.city_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.city_id),
c AS (SELECT c.city_id, c.city_name, round_even(100.0 * coalesce(d.deals, 0) / l.listings * 100, 0) / 100 AS liq
      FROM cities c JOIN l USING (city_id) LEFT JOIN d USING (city_id)),
b AS (SELECT * FROM c ORDER BY liq DESC, city_name, city_id LIMIT 1),
w AS (SELECT * FROM c ORDER BY liq, city_name, city_id LIMIT 1)
SELECT b.city_id AS best_city_id, b.city_name AS best_city, b.liq AS best_liquidity_pct,
       w.city_id AS worst_city_id, w.city_name AS worst_city, w.liq AS worst_liquidity_pct,
       round_even((b.liq - w.liq) * 100, 0) / 100 AS gap_pct_points,
       round_even(b.liq / nullif(w.liq, 0) * 100, 0) / 100 AS ratio
FROM b, w
