-- Thirteen consistency checks of the clickstream and entity tables.
WITH e AS (SELECT user_id,
                  count(DISTINCT event_id) FILTER (WHERE event_type = 'user_registered') AS regs,
                  min(timestamp) FILTER (WHERE event_type = 'user_registered') AS reg,
                  min(timestamp) FILTER (WHERE event_type = 'pet_profile_created') AS prof,
                  min(timestamp) FILTER (WHERE event_type = 'partner_discount_used') AS disc
           FROM clickstream_events GROUP BY user_id),
u AS (SELECT DISTINCT users.user_id, e.regs, e.reg, e.prof, e.disc,
             users.user_id IN (SELECT user_id FROM user_profiles WHERE has_pet_profile = true) AS owner,
             users.user_id IN (SELECT user_id FROM partner_discounts) AS disc_row
      FROM users LEFT JOIN e USING (user_id)),
bl AS (SELECT b.*, l.created_at, l.status AS listing_status FROM view_bookings b JOIN listings l USING (listing_id)),
db AS (SELECT d.closed_at, b.status, b.booked_at FROM deals d JOIN view_bookings b USING (booking_id))
SELECT * FROM (VALUES
  (1, 'events_without_user', (SELECT count(DISTINCT event_id) FROM clickstream_events WHERE user_id NOT IN (SELECT user_id FROM users))),
  (2, 'duplicate_registrations', (SELECT count(*) FROM u WHERE regs > 1)),
  (3, 'deals_on_cancelled_bookings', (SELECT count(*) FROM db WHERE status = 'cancelled')),
  (4, 'booked_with_zero_views', (SELECT count(*) FROM listings WHERE view_count = 0 AND listing_id IN (SELECT listing_id FROM view_bookings))),
  (5, 'users_without_registration', (SELECT count(*) FROM u WHERE coalesce(regs, 0) = 0)),
  (6, 'profile_before_registration', (SELECT count(*) FROM u WHERE prof < reg)),
  (7, 'discount_before_profile', (SELECT count(*) FROM u WHERE disc < prof)),
  (8, 'booking_before_listing', (SELECT count(*) FROM bl WHERE booked_at < created_at)),
  (9, 'deal_before_booking', (SELECT count(*) FROM db WHERE closed_at < booked_at)),
  (10, 'pet_profile_event_mismatch', (SELECT count(*) FROM u WHERE owner <> (prof IS NOT NULL))),
  (11, 'discount_event_mismatch', (SELECT count(*) FROM u WHERE disc_row <> (disc IS NOT NULL))),
  (12, 'discount_without_pet_profile', (SELECT count(*) FROM u WHERE disc_row AND NOT owner)),
  (13, 'booking_on_inactive_listing', (SELECT count(*) FROM bl WHERE listing_status = 'inactive'))
) v(check_no, check_name, violations)
