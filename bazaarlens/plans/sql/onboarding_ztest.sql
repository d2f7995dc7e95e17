-- Two-proportion z-test of registration-to-profile conversion, UA against PL.
WITH j AS (SELECT u.country, (EXISTS (SELECT 1 FROM clickstream_events e WHERE e.user_id = u.user_id AND e.event_type = 'pet_profile_created'))::INT AS p FROM users u),
c AS (SELECT count(*) FILTER (WHERE country = 'UA') AS n_a, coalesce(sum(p) FILTER (WHERE country = 'UA'), 0)::BIGINT AS x_a,
             count(*) FILTER (WHERE country = 'PL') AS n_b, coalesce(sum(p) FILTER (WHERE country = 'PL'), 0)::BIGINT AS x_b FROM j),
z AS (SELECT *, x_a / nullif(n_a, 0) AS p_a, x_b / nullif(n_b, 0) AS p_b, (x_a + x_b) / nullif(n_a + n_b, 0) AS p FROM c)
SELECT 'UA' AS group_a, 'PL' AS group_b, n_a, x_a, n_b, x_b, p_a, p_b,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN (p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b)) END AS z,
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1 THEN abs((p_a - p_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b))) > 1.96 END AS significant
FROM z
