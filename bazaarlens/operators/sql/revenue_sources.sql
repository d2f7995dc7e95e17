-- Promotion payments, booking fees and GMV; the first two are revenue.
SELECT 'promotions' AS source, coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS amount, true AS is_revenue FROM listing_promotions
UNION ALL SELECT 'booking_fees', coalesce(sum(booking_fee), 0)::DECIMAL(20,2), true FROM view_bookings
UNION ALL SELECT 'gmv', coalesce(sum(deal_amount), 0)::DECIMAL(20,2), false FROM deals
