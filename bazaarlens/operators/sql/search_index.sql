-- Terms of active listings with a title of their own or the earliest of its copies.
WITH n AS (
  SELECT *, trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings WHERE status = 'active'),
k AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY title_norm ORDER BY created_at, listing_id) = 1),
w AS (
  SELECT listing_id, true AS in_title, unnest(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+')) AS term FROM k
  UNION ALL
  SELECT listing_id, false, unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{Nd}]+')) FROM k)
SELECT term, listing_id, bool_or(in_title) AS in_title, count(*) AS occurrences,
       count(*) OVER (PARTITION BY term) AS listings_with_term
FROM w WHERE term <> '' GROUP BY term, listing_id
