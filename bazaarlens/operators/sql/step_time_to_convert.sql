-- Hours from registration to profile and from profile to discount, per country.
WITH f AS (
  SELECT user_id,
         min(timestamp) FILTER (WHERE event_type = 'user_registered') AS r,
         min(timestamp) FILTER (WHERE event_type = 'pet_profile_created') AS p,
         min(timestamp) FILTER (WHERE event_type = 'partner_discount_used') AS d
  FROM clickstream_events GROUP BY user_id),
t AS (
  SELECT u.country, 'registered_to_profile' AS transition, (epoch_us(f.p) - epoch_us(f.r)) / 3.6e9 AS hours
  FROM users u JOIN f USING (user_id) WHERE f.r IS NOT NULL AND f.p IS NOT NULL AND f.p >= f.r
  UNION ALL
  SELECT u.country, 'profile_to_discount', (epoch_us(f.d) - epoch_us(f.p)) / 3.6e9
  FROM users u JOIN f USING (user_id) WHERE f.p IS NOT NULL AND f.d IS NOT NULL AND f.d >= f.p)
SELECT country, transition, count(*) AS users, median(hours) AS median_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM t GROUP BY country, transition
