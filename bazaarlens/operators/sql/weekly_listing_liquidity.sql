-- Listings, deals and liquidity per Monday-based week of listing creation.
WITH d AS (SELECT b.listing_id, count(*) AS deals FROM deals JOIN view_bookings b USING (booking_id) GROUP BY b.listing_id)
SELECT date_trunc('week', l.created_at)::DATE AS week, count(*) AS listings, count(*) FILTER (WHERE d.deals > 0) AS listings_with_deal,
       coalesce(sum(d.deals), 0)::BIGINT AS deals,
       round_even(100.0 * coalesce(sum(d.deals), 0) / count(*) * 100, 0) / 100 AS liquidity_pct
FROM listings l LEFT JOIN d USING (listing_id) GROUP BY 1
