-- Take rate on confirmed bookings' fees against the accrued rate.
WITH p AS (SELECT coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS promotions FROM listing_promotions),
f AS (SELECT coalesce(sum(booking_fee) FILTER (WHERE status = 'confirmed'), 0)::DECIMAL(20,2) AS fees_confirmed,
             coalesce(sum(booking_fee) FILTER (WHERE status = 'cancelled'), 0)::DECIMAL(20,2) AS fees_cancelled,
             coalesce(sum(booking_fee) FILTER (WHERE status IS NULL OR status NOT IN ('confirmed', 'cancelled')), 0)::DECIMAL(20,2) AS fees_other,
             coalesce(sum(booking_fee), 0)::DECIMAL(20,2) AS fees FROM view_bookings),
g AS (SELECT coalesce(sum(deal_amount), 0)::DECIMAL(20,2) AS gmv FROM deals),
r AS (SELECT *, 100.0 * (promotions + fees)::DOUBLE / nullif(gmv::DOUBLE, 0) AS acc,
             100.0 * (promotions + fees_confirmed)::DOUBLE / nullif(gmv::DOUBLE, 0) AS rea FROM p, f, g)
SELECT promotions, fees_confirmed, fees_cancelled, fees_other, gmv,
       round_even(acc * 100, 0) / 100 AS accrued_pct, round_even(rea * 100, 0) / 100 AS realized_pct,
       round_even((acc - rea) * 100, 0) / 100 AS gap_pct_points
FROM r
