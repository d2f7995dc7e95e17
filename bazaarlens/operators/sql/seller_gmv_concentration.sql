-- Top-1% share and Gini of GMV per user, by country.
WITH s AS (SELECT l.seller_id AS user_id, sum(d.deal_amount) AS gmv
           FROM deals d JOIN view_bookings b USING (booking_id) JOIN listings l ON l.listing_id = b.listing_id GROUP BY l.seller_id),
g AS (SELECT u.country, coalesce(s.gmv, 0)::DECIMAL(20,2) AS gmv FROM users u LEFT JOIN s USING (user_id)),
r AS (SELECT country, gmv::DOUBLE AS x, row_number() OVER (PARTITION BY country ORDER BY gmv) AS i,
             row_number() OVER (PARTITION BY country ORDER BY gmv DESC) AS j, count(*) OVER (PARTITION BY country) AS n,
             count(*) FILTER (WHERE gmv > 0) OVER (PARTITION BY country) AS m FROM g),
a AS (SELECT country, max(n) AS users, max(m) AS sellers_with_gmv, sum(x) AS total,
             sum(x) FILTER (WHERE j <= ceil(0.01 * m) AND x > 0) AS top, sum((2 * i - n - 1) * x) AS gsum FROM r GROUP BY country),
t AS (SELECT country, sum(gmv)::DECIMAL(20,2) AS gmv FROM g GROUP BY country)
SELECT a.country, a.users, a.sellers_with_gmv, t.gmv,
       CASE WHEN a.total <> 0 THEN round_even(coalesce(a.top, 0) * 100.0 / a.total * 100, 0) / 100 END AS top1pct_share_pct,
       CASE WHEN a.total <> 0 THEN a.gsum / (a.users::DOUBLE * a.users * (a.total / a.users)) END AS gini
FROM a JOIN t USING (country)
