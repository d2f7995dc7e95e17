-- Bookings where the buyer is the listing's seller.
SELECT b.booking_id, b.listing_id, b.buyer_id, b.status
FROM view_bookings b JOIN listings l USING (listing_id) WHERE b.buyer_id = l.seller_id
