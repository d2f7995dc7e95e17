-- Sellers by whether their first paid promotion brought a booking, and those who bought again afterwards.
WITH p AS (SELECT seller_id, listing_id, promo_id, purchased_at AS paid_at FROM listing_promotions JOIN listings USING (listing_id)
           WHERE amount_paid IS NOT NULL AND purchased_at IS NOT NULL),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY paid_at, promo_id) = 1),
s AS (SELECT EXISTS (SELECT 1 FROM view_bookings b WHERE b.listing_id = f.listing_id AND booked_at >= paid_at AND booked_at < paid_at + INTERVAL 3 DAY) AS brought_booking,
             EXISTS (SELECT 1 FROM p WHERE p.seller_id = f.seller_id AND p.paid_at >= f.paid_at + INTERVAL 3 DAY AND p.paid_at < f.paid_at + INTERVAL 17 DAY) AS again
      FROM f WHERE paid_at + INTERVAL 17 DAY <= (SELECT max(paid_at) FROM p))
SELECT brought_booking, count(*) AS sellers, count(*) FILTER (WHERE again) AS bought_again,
       round_even(100.0::double * count(*) FILTER (WHERE again) / count(*), 2) AS pct_again
FROM s GROUP BY 1
