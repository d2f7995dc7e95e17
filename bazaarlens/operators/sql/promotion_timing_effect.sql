-- Bookings in the three days before and after each promotion purchase, per type.
WITH l AS (SELECT listing_id, min(created_at) AS created_at FROM listings GROUP BY listing_id),
p AS (SELECT row_number() OVER () AS i, listing_id, promo_type, purchased_at AS t, created_at <= purchased_at - INTERVAL 72 HOUR AS is_full
      FROM listing_promotions JOIN l USING (listing_id) WHERE promo_type IS NOT NULL AND purchased_at IS NOT NULL),
c AS (SELECT i, any_value(promo_type) AS promo_type, any_value(is_full) AS is_full,
             count(*) FILTER (WHERE booked_at >= t - INTERVAL 72 HOUR AND booked_at < t) AS b,
             count(*) FILTER (WHERE booked_at >= t AND booked_at < t + INTERVAL 72 HOUR) AS a
      FROM p LEFT JOIN view_bookings USING (listing_id) GROUP BY i)
SELECT promo_type, count(*) AS promotions, sum(b)::BIGINT AS bookings_before, sum(a)::BIGINT AS bookings_after,
       count(*) FILTER (WHERE is_full) AS full_promotions,
       coalesce(sum(b) FILTER (WHERE is_full), 0)::BIGINT AS full_before,
       coalesce(sum(a) FILTER (WHERE is_full), 0)::BIGINT AS full_after,
       round_even(100.0 * (sum(a) FILTER (WHERE is_full)) / nullif(sum(b) FILTER (WHERE is_full), 0), 0) / 100 AS full_ratio
FROM c GROUP BY promo_type
