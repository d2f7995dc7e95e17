-- Every listing with each booking, each deal of it and each promotion; children multiply rows.
SELECT l.listing_id, l.seller_id, l.category_id, l.city_id, l.title, l.description, l.price, l.created_at, l.status, l.view_count,
       b.booking_id, b.buyer_id, b.status AS booking_status, d.deal_id, d.deal_amount, d.closed_at,
       u.country, c.city_name, p.amount_paid
FROM listings l
LEFT JOIN view_bookings b ON b.listing_id = l.listing_id
LEFT JOIN deals d ON d.booking_id = b.booking_id
LEFT JOIN users u ON u.user_id = l.seller_id
LEFT JOIN cities c ON c.city_id = l.city_id
LEFT JOIN listing_promotions p ON p.listing_id = l.listing_id
