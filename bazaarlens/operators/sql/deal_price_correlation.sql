-- Pearson correlation between deal amount and the listing's price.
WITH p AS (SELECT d.deal_amount::DOUBLE AS x, l.price::DOUBLE AS y FROM deals d JOIN view_bookings b USING (booking_id)
           JOIN listings l ON l.listing_id = b.listing_id WHERE d.deal_amount IS NOT NULL AND l.price IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p
