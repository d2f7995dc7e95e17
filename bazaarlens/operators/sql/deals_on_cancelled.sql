-- Deals on cancelled bookings, on bookings without a valid status, and without a booking.
SELECT count(*) FILTER (WHERE b.booking_id IS NOT NULL AND b.status = 'cancelled') AS deals_on_cancelled,
       count(*) FILTER (WHERE b.booking_id IS NOT NULL AND (b.status IS NULL OR b.status NOT IN ('confirmed', 'cancelled'))) AS deals_on_other_status,
       count(*) FILTER (WHERE b.booking_id IS NULL) AS deals_without_booking
FROM deals d LEFT JOIN view_bookings b USING (booking_id)
