-- Booked share of paid-promoted against unpromoted listings per category.
WITH l AS (
  SELECT c.category_name,
         l.listing_id IN (SELECT listing_id FROM listing_promotions WHERE amount_paid IS NOT NULL) AS paid,
         l.listing_id IN (SELECT listing_id FROM view_bookings) AS booked
  FROM listings l JOIN categories c USING (category_id)),
a AS (SELECT category_name, count(*) FILTER (WHERE paid) AS promoted, count(*) FILTER (WHERE paid AND booked) AS promoted_booked,
             count(*) FILTER (WHERE NOT paid) AS unpromoted, count(*) FILTER (WHERE NOT paid AND booked) AS unpromoted_booked
      FROM l GROUP BY category_name)
SELECT category_name, promoted, promoted_booked,
       round_even(100.0 * promoted_booked / nullif(promoted, 0) * 100, 0) / 100 AS promoted_booked_pct,
       unpromoted, unpromoted_booked,
       round_even(100.0 * unpromoted_booked / nullif(unpromoted, 0) * 100, 0) / 100 AS unpromoted_booked_pct,
       round_even((100.0 * promoted_booked / nullif(promoted, 0) - 100.0 * unpromoted_booked / nullif(unpromoted, 0)) * 100, 0) / 100 AS uplift_pct_points
FROM a
