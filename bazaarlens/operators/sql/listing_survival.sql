-- Kaplan-Meier estimate of the share of listings still waiting for a first booking.
WITH a AS (SELECT greatest((SELECT max(created_at) FROM listings), (SELECT max(booked_at) FROM view_bookings)) AS as_of),
f AS (SELECT listing_id, min(booked_at) AS first FROM view_bookings GROUP BY 1),
w AS (SELECT category_id, f.first IS NOT NULL AS booked,
             greatest(0, floor((epoch_us(coalesce(f.first, as_of)) - epoch_us(created_at)) / 86400000000)::bigint) AS wait
      FROM listings l CROSS JOIN a LEFT JOIN f USING (listing_id)
      WHERE status = 'active' AND (f.first IS NOT NULL OR l.listing_id NOT IN (SELECT listing_id FROM f))),
d AS (SELECT category_id, wait AS day, count(*) AS booked,
             (SELECT count(*) FROM w r WHERE r.category_id = w.category_id AND r.wait >= w.wait) AS at_risk
      FROM w WHERE booked GROUP BY category_id, wait)
SELECT category_id, day, at_risk, booked,
       product(1 - booked / at_risk) OVER (PARTITION BY category_id ORDER BY day) AS share_waiting
FROM d
