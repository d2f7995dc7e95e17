-- Booking rates of promoted and unpromoted listings matched on category, city and week.
WITH l AS (SELECT category_id, city_id, date_trunc('week', created_at) AS week,
                  listing_id IN (SELECT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL) AS paid,
                  listing_id IN (SELECT listing_id FROM view_bookings) AS booked FROM listings),
g AS (SELECT count(*) FILTER (WHERE paid) AS p, count(*) FILTER (WHERE NOT paid) AS u,
             count(*) FILTER (WHERE paid AND booked) AS pb, count(*) FILTER (WHERE NOT paid AND booked) AS ub
      FROM l GROUP BY category_id, city_id, week),
m AS (SELECT count(*) AS groups, sum(p) AS p, sum(u) AS u, 100.0 * sum(pb) / sum(p) AS x, sum(100.0 * ub / u * p) / sum(p) AS y
      FROM g WHERE p > 0 AND u > 0)
SELECT groups, coalesce(p, 0)::BIGINT AS promoted, coalesce(u, 0)::BIGINT AS unpromoted,
       (SELECT coalesce(sum(p), 0)::BIGINT FROM g WHERE u = 0) AS unmatched_promoted,
       round_even(x * 100, 0) / 100 AS pct_promoted, round_even(y * 100, 0) / 100 AS pct_unpromoted,
       round_even((x - y) * 100, 0) / 100 AS uplift
FROM m
