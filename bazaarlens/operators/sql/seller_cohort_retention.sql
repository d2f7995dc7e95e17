-- Weekly seller cohorts and the share listing again in each later week.
WITH a AS (SELECT DISTINCT seller_id, date_trunc('week', created_at)::DATE AS week FROM listings),
s AS (SELECT a.seller_id, min(a.week) AS cohort_week, u.country FROM a JOIN users u ON u.user_id = a.seller_id GROUP BY a.seller_id, u.country),
c AS (SELECT s.country, s.cohort_week, (datediff('day', s.cohort_week, a.week) // 7)::INT AS week_offset, count(*) AS active_sellers
      FROM a JOIN s USING (seller_id) GROUP BY 1, 2, 3),
z AS (SELECT country, cohort_week, count(*) AS sellers FROM s GROUP BY 1, 2),
g AS (SELECT z.*, unnest(range(0, (datediff('day', z.cohort_week, (SELECT max(week) FROM a)) // 7) + 1))::INT AS week_offset FROM z)
SELECT g.country, g.cohort_week, g.week_offset, g.sellers, coalesce(c.active_sellers, 0) AS active_sellers,
       round_even(100.0 * coalesce(c.active_sellers, 0) / g.sellers * 100, 0) / 100 AS retention_pct
FROM g LEFT JOIN c USING (country, cohort_week, week_offset)
