-- Which of the nine expected product steps the clickstream logs.
WITH s AS (SELECT * FROM (VALUES (1, 'user_registered'), (2, 'pet_profile_created'), (3, 'partner_discount_used'),
                                 (4, 'listing_created'), (5, 'listing_promoted'), (6, 'listing_viewed'),
                                 (7, 'booking_created'), (8, 'booking_cancelled'), (9, 'deal_closed')) v(step_no, event_type))
SELECT s.step_no::INT AS step_no, s.event_type, count(e.event_type) AS events, count(e.event_type) > 0 AS logged
FROM s LEFT JOIN clickstream_events e USING (event_type) GROUP BY s.step_no, s.event_type
