-- Ten newest listings per city.
SELECT * FROM (
  SELECT l.city_id, (row_number() OVER (PARTITION BY l.city_id ORDER BY l.created_at DESC, l.listing_id DESC))::INT AS rank,
         l.listing_id, c.city_name, l.created_at, l.title
  FROM listings l LEFT JOIN cities c USING (city_id))
WHERE rank <= 10
