-- Accrued take rate: promotions plus all booking fees over GMV.
WITH p AS (SELECT coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS promotions FROM listing_promotions),
f AS (SELECT coalesce(sum(booking_fee), 0)::DECIMAL(20,2) AS booking_fees FROM view_bookings),
g AS (SELECT coalesce(sum(deal_amount), 0)::DECIMAL(20,2) AS gmv FROM deals)
SELECT promotions, booking_fees, gmv,
       round_even(100.0 * (promotions + booking_fees)::DOUBLE / nullif(gmv::DOUBLE, 0) * 100, 0) / 100 AS take_rate_pct
FROM p, f, g
