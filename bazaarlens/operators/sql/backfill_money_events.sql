-- The clickstream completed by listing, promotion, booking, cancellation and deal events.
WITH e AS (
  SELECT 'clickstream_events' AS source, event_id AS source_id, event_type, user_id, NULL::BIGINT AS listing_id, "timestamp" AS ts FROM clickstream_events
  UNION ALL SELECT 'listings', listing_id, 'listing_created', seller_id, listing_id, created_at FROM listings
  UNION ALL SELECT 'listing_promotions', promo_id, 'listing_promoted', seller_id, p.listing_id, purchased_at
            FROM listing_promotions p LEFT JOIN listings l ON l.listing_id = p.listing_id
  UNION ALL SELECT 'view_bookings', booking_id, 'booking_created', buyer_id, listing_id, booked_at FROM view_bookings
  UNION ALL SELECT 'view_bookings', booking_id, 'booking_cancelled', buyer_id, listing_id, NULL FROM view_bookings WHERE status = 'cancelled'
  UNION ALL SELECT 'deals', deal_id, 'deal_closed', buyer_id, listing_id, closed_at FROM deals d LEFT JOIN view_bookings b ON b.booking_id = d.booking_id),
r AS (SELECT *, row_number() OVER (PARTITION BY source, source_id, event_type
                                   ORDER BY ts DESC NULLS LAST, user_id DESC NULLS LAST, listing_id DESC NULLS LAST) AS place FROM e)
SELECT source, source_id, event_type, user_id, listing_id, ts AS "timestamp" FROM r WHERE place = 1
