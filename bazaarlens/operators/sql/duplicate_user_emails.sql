-- Email addresses shared by two or more users after trimming and lower-casing.
WITH n AS (
  SELECT user_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email_norm
  FROM users WHERE email IS NOT NULL)
SELECT email_norm, count(DISTINCT user_id) AS users, min(user_id) AS first_user_id
FROM n GROUP BY email_norm HAVING count(DISTINCT user_id) >= 2
