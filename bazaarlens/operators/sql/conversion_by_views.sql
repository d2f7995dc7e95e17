-- Booking rate of active listings per 30-view bucket, empty buckets included.
WITH a AS (
  SELECT (floor(view_count / 30) * 30)::BIGINT AS bucket_start,
         EXISTS (SELECT 1 FROM view_bookings b WHERE b.listing_id = l.listing_id) AS booked
  FROM listings l WHERE status = 'active' AND view_count IS NOT NULL),
g AS (SELECT unnest(range(0, (SELECT max(bucket_start) FROM a) + 1, 30))::BIGINT AS bucket_start),
c AS (SELECT g.bucket_start, count(a.bucket_start) AS listings, count(*) FILTER (WHERE a.booked) AS booked_listings
      FROM g LEFT JOIN a USING (bucket_start) GROUP BY g.bucket_start)
SELECT bucket_start, listings, booked_listings,
       round_even(100.0 * booked_listings / nullif(listings, 0) * 100, 0) / 100 AS pct_booked
FROM c
