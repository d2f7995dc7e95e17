-- Per city: best and worst category by liquidity, their gap and ratio.
WITH d AS (SELECT b.listing_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id),
a AS (SELECT l.city_id, l.category_id, count(*) AS listings, coalesce(sum(d.deals), 0) AS deals
      FROM listings l LEFT JOIN d USING (listing_id) GROUP BY l.city_id, l.category_id),
r AS (SELECT a.city_id, c.city_name, a.category_id, k.category_name,
             round_even(100.0 * a.deals / a.listings * 100, 0) / 100 AS liq
      FROM a LEFT JOIN cities c USING (city_id) JOIN categories k USING (category_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY liq DESC, category_name, category_id) AS rb,
             row_number() OVER (PARTITION BY city_id ORDER BY liq, category_name, category_id) AS rw,
             count(*) OVER (PARTITION BY city_id) AS n FROM r)
SELECT b.city_id, b.city_name, b.n AS categories, b.category_name AS best_category, b.liq AS best_liquidity_pct,
       w.category_name AS worst_category, w.liq AS worst_liquidity_pct,
       round_even((b.liq - w.liq) * 100, 0) / 100 AS gap_pct_points,
       round_even(b.liq / nullif(w.liq, 0) * 100, 0) / 100 AS ratio
FROM o b JOIN o w ON b.city_id = w.city_id AND b.rb = 1 AND w.rw = 1
