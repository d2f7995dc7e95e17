-- Share of dead listings per country of the listing's city.
SELECT c.country, count(*) AS listings,
       count(*) FILTER (WHERE l.status = 'inactive' OR (l.status = 'active' AND l.view_count = 0)) AS dead,
       round_even(100.0 * count(*) FILTER (WHERE l.status = 'inactive' OR (l.status = 'active' AND l.view_count = 0)) / count(*) * 100, 0) / 100 AS dead_pct
FROM listings l JOIN cities c USING (city_id) GROUP BY c.country
