-- Repeated normalised titles with their size, copies, sellers and active listings.
WITH n AS (
  SELECT seller_id, status,
         trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings)
SELECT title_norm, count(*) AS listings, count(*) - 1 AS copies, count(DISTINCT seller_id) AS sellers,
       count(*) FILTER (WHERE status = 'active') AS active_listings
FROM n GROUP BY title_norm HAVING count(*) >= 2
