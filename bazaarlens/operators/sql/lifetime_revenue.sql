-- Payments by whole weeks since registration, over every week begun by the latest payment.
WITH p AS (
  SELECT seller_id AS user_id, purchased_at AS paid_at, amount_paid AS amount FROM listing_promotions JOIN listings USING (listing_id)
  UNION ALL SELECT buyer_id, booked_at, booking_fee FROM view_bookings WHERE status = 'confirmed'),
u AS (SELECT *, date_trunc('week', registered_at)::date AS cohort_week FROM users),
c AS (SELECT country, cohort_week, paid_at, amount, (epoch_us(paid_at) - epoch_us(registered_at)) // 604800000000 AS week
      FROM p JOIN u USING (user_id) WHERE paid_at >= registered_at AND amount IS NOT NULL),
a AS (SELECT max(paid_at) AS as_of FROM c),
g AS (SELECT country, cohort_week, users, week, as_of
      FROM (SELECT country, cohort_week, count(*) AS users FROM u GROUP BY ALL), a, range(0, 2000) w(week)
      WHERE cohort_week::timestamp + week * INTERVAL 7 DAY <= as_of),
s AS (SELECT g.*, coalesce((SELECT sum(amount) FROM c WHERE c.country = g.country AND c.cohort_week = g.cohort_week AND c.week = g.week), 0) AS revenue FROM g)
SELECT country, cohort_week, week::int AS week, users, revenue::decimal(20,2) AS revenue,
       sum(revenue) OVER d AS revenue_to_date, round_even((sum(revenue) OVER d)::double / users, 2) AS value_per_user,
       cohort_week::timestamp + (week + 2) * INTERVAL 7 DAY <= as_of AS complete
FROM s WINDOW d AS (PARTITION BY country, cohort_week ORDER BY week)
