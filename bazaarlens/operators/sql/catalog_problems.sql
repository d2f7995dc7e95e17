-- Listings and catalog share per quality problem, plus any problem.
WITH n AS (
  SELECT *, trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings),
k AS (SELECT title_norm, arg_min(listing_id, (created_at, listing_id)) AS kept FROM n GROUP BY title_norm),
a AS (SELECT max(created_at) AS as_of FROM listings),
f AS (
  SELECT n.listing_id <> k.kept AS c1,
         coalesce(n.status = 'inactive', false) AS c2,
         coalesce(n.status = 'active' AND n.view_count = 0, false) AS c3,
         EXISTS (SELECT 1 FROM listing_moderation_logs m WHERE m.listing_id = n.listing_id AND m.resolved = false) AS c4,
         coalesce(n.status = 'active'
                  AND NOT EXISTS (SELECT 1 FROM view_bookings b WHERE b.listing_id = n.listing_id)
                  AND n.created_at < a.as_of - INTERVAL 14 DAY, false) AS c5
  FROM n JOIN k USING (title_norm), a),
c AS (
  SELECT 'copy' AS problem, count(*) FILTER (WHERE c1) AS listings FROM f
  UNION ALL SELECT 'inactive', count(*) FILTER (WHERE c2) FROM f
  UNION ALL SELECT 'no_views', count(*) FILTER (WHERE c3) FROM f
  UNION ALL SELECT 'open_complaint', count(*) FILTER (WHERE c4) FROM f
  UNION ALL SELECT 'stale', count(*) FILTER (WHERE c5) FROM f
  UNION ALL SELECT 'any_problem', count(*) FILTER (WHERE c1 OR c2 OR c3 OR c4 OR c5) FROM f)
SELECT problem, listings, round_even(100.0 * listings / nullif((SELECT count(*) FROM listings), 0) * 100, 0) / 100 AS pct_of_catalog
FROM c
