-- Five problem flags per listing and the score left after their penalties.
WITH n AS (
  SELECT *, trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings),
k AS (SELECT title_norm, arg_min(listing_id, (created_at, listing_id)) AS kept FROM n GROUP BY title_norm),
a AS (SELECT max(created_at) AS as_of FROM listings),
f AS (
  SELECT n.listing_id,
         n.listing_id <> k.kept AS is_copy,
         coalesce(n.status = 'inactive', false) AS is_inactive,
         coalesce(n.status = 'active' AND n.view_count = 0, false) AS no_views,
         EXISTS (SELECT 1 FROM listing_moderation_logs m WHERE m.listing_id = n.listing_id AND m.resolved = false) AS open_complaint,
         coalesce(n.status = 'active'
                  AND NOT EXISTS (SELECT 1 FROM view_bookings b WHERE b.listing_id = n.listing_id)
                  AND n.created_at < a.as_of - INTERVAL 14 DAY, false) AS is_stale
  FROM n JOIN k USING (title_norm), a)
SELECT *, CAST(100 - 40 * is_copy::INT - 25 * is_inactive::INT - 20 * no_views::INT
               - 20 * open_complaint::INT - 15 * is_stale::INT AS INT) AS score
FROM f
