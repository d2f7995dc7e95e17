-- Two-proportion z-test of listing-to-deal conversion, UA against PL sellers.
WITH dl AS (SELECT DISTINCT b.listing_id FROM deals JOIN view_bookings b USING (booking_id)),
l AS (SELECT u.country, l.listing_id IN (SELECT listing_id FROM dl) AS converted FROM listings l JOIN users u ON u.user_id = l.seller_id),
c AS (SELECT count(*) FILTER (WHERE country = 'UA') AS n_a, count(*) FILTER (WHERE country = 'UA' AND converted) AS x_a,
             count(*) FILTER (WHERE country = 'PL') AS n_b, count(*) FILTER (WHERE country = 'PL' AND converted) AS x_b FROM l),
z AS (SELECT *, x_a / nullif(n_a, 0) AS p_a, x_b / nullif(n_b, 0) AS p_b, (x_a + x_b) / nullif(n_a + n_b, 0) AS p FROM c)
SELECT 'UA' AS group_a, 'PL' AS group_b, n_a, x_a, n_b, x_b, p_a, p_b,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN (p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b)) END AS z,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN abs((p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b))) > 1.96 END AS significant
FROM z
