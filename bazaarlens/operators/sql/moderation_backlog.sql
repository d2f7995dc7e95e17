-- Unresolved complaints per flag reason.
SELECT flag_reason, count(*) AS complaints,
       count(*) FILTER (WHERE resolved = false) AS unresolved,
       count(*) FILTER (WHERE resolved IS NULL) AS unknown,
       round_even(100.0 * count(*) FILTER (WHERE resolved = false) / count(*) * 100, 0) / 100 AS pct_unresolved
FROM listing_moderation_logs WHERE flag_reason IS NOT NULL GROUP BY flag_reason
