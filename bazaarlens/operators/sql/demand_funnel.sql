-- Six independently counted demand steps with step-to-step and end-to-end percentages.
WITH c AS (
  SELECT 1 AS step_no, 'all_listings' AS step, (SELECT count(DISTINCT listing_id) FROM listings) AS count
  UNION ALL SELECT 2, 'active', (SELECT count(DISTINCT listing_id) FROM listings WHERE status = 'active')
  UNION ALL SELECT 3, 'active_with_views', (SELECT count(DISTINCT listing_id) FROM listings WHERE status = 'active' AND view_count > 0)
  UNION ALL SELECT 4, 'bookings', (SELECT count(DISTINCT booking_id) FROM view_bookings)
  UNION ALL SELECT 5, 'confirmed_bookings', (SELECT count(DISTINCT booking_id) FROM view_bookings WHERE status = 'confirmed')
  UNION ALL SELECT 6, 'deals', (SELECT count(DISTINCT deal_id) FROM deals))
SELECT step_no::INT AS step_no, step, count,
       round_even(100.0 * count / nullif(lag(count) OVER (ORDER BY step_no), 0) * 100, 0) / 100 AS pct_of_previous,
       round_even(100.0 * count / nullif(first_value(count) OVER (ORDER BY step_no), 0) * 100, 0) / 100 AS pct_of_first
FROM c
