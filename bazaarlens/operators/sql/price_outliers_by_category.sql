-- Listings priced outside the 1.5 IQR fences of their category.
WITH q AS (
  SELECT category_id, quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3
  FROM listings WHERE price IS NOT NULL GROUP BY category_id)
SELECT * FROM (
  SELECT l.listing_id, l.category_id, l.price::DOUBLE AS price, q.q1, q.q3,
         CASE WHEN l.price::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low'
              WHEN l.price::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'high' END AS side
  FROM listings l JOIN q USING (category_id) WHERE l.price IS NOT NULL)
WHERE side IS NOT NULL
