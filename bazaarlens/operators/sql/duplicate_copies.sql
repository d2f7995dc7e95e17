-- Copies of earlier listings by normalised title; the kept listing is the earliest (created_at, listing_id).
WITH n AS (
  SELECT listing_id, created_at,
         trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings),
k AS (
  SELECT title_norm, arg_min(listing_id, (created_at, listing_id)) AS kept_listing_id
  FROM n GROUP BY title_norm)
SELECT n.listing_id, n.title_norm, n.listing_id <> k.kept_listing_id AS is_copy, k.kept_listing_id
FROM n JOIN k USING (title_norm)
