-- Deals closed before their listing was created.
SELECT count(d.closed_at) AS deals_checked, count(*) FILTER (WHERE d.closed_at < l.created_at) AS deals_before_listing
FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id
