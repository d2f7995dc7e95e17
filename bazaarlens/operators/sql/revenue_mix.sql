-- Promotions and booking fees as shares of revenue, with the total.
WITH p AS (SELECT coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS a FROM listing_promotions),
f AS (SELECT coalesce(sum(booking_fee), 0)::DECIMAL(20,2) AS a FROM view_bookings),
r AS (SELECT 'promotions' AS source, p.a AS amount, p.a + f.a AS total FROM p, f
      UNION ALL SELECT 'booking_fees', f.a, p.a + f.a FROM p, f
      UNION ALL SELECT 'total', p.a + f.a, p.a + f.a FROM p, f)
SELECT source, amount::DECIMAL(20,2) AS amount, round_even(100.0 * amount::DOUBLE / nullif(total::DOUBLE, 0) * 10, 0) / 10 AS share_pct FROM r
