-- Cancelled share of bookings, and all deals over confirmed bookings.
WITH b AS (SELECT count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
                  count(*) FILTER (WHERE status = 'confirmed') AS confirmed FROM view_bookings),
d AS (SELECT count(*) AS deals FROM deals)
SELECT bookings, cancelled, confirmed, deals,
       round_even(100.0 * cancelled / nullif(bookings, 0) * 100, 0) / 100 AS cancel_rate_pct,
       round_even(100.0 * deals / nullif(confirmed, 0) * 100, 0) / 100 AS deals_per_confirmed_pct
FROM b, d
