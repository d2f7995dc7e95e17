-- Copies against other listings: complaints and share of listings with one.
WITH n AS (
  SELECT listing_id, created_at,
         trim(regexp_replace(lower(title), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_norm
  FROM listings),
k AS (SELECT title_norm, arg_min(listing_id, (created_at, listing_id)) AS kept FROM n GROUP BY title_norm),
c AS (SELECT listing_id, count(*) AS complaints FROM listing_moderation_logs GROUP BY listing_id),
g AS (
  SELECT CASE WHEN n.listing_id <> k.kept THEN 'copy' ELSE 'other' END AS grp, coalesce(c.complaints, 0) AS complaints
  FROM n JOIN k USING (title_norm) LEFT JOIN c USING (listing_id)),
groups AS (SELECT * FROM (VALUES ('copy'), ('other')) v(grp)),
agg AS (
  SELECT groups.grp, count(g.grp) AS listings, coalesce(sum(g.complaints), 0) AS complaints,
         count(*) FILTER (WHERE g.complaints > 0) AS listings_with_complaint
  FROM groups LEFT JOIN g USING (grp) GROUP BY groups.grp)
SELECT grp AS "group", listings, complaints::BIGINT AS complaints, listings_with_complaint,
       round_even(100.0 * listings_with_complaint / nullif(listings, 0) * 100, 0) / 100 AS pct_with_complaint
FROM agg
