-- The buyer's latest event strictly before each booking.
WITH l AS (
  SELECT b.booking_id, b.status, b.booked_at, max(e."timestamp") AS last_at, arg_max(e.event_type, (e."timestamp", e.event_id)) AS event_type
  FROM view_bookings b LEFT JOIN clickstream_events e ON e.user_id = b.buyer_id AND e."timestamp" < b.booked_at
  WHERE b.booked_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(event_type, '(none)') AS last_event, count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       round_even(100.0::double * count(*) FILTER (WHERE status = 'cancelled') / count(*), 2) AS cancel_pct,
       median((epoch_us(booked_at) - epoch_us(last_at)) / 3.6e9::double) AS median_hours
FROM l GROUP BY 1
