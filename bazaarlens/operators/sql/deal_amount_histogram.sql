-- Ten equal-width bins of deal amounts, the last bin closed.
WITH v AS (SELECT deal_amount::DOUBLE AS v FROM deals WHERE deal_amount IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
k AS (SELECT CASE WHEN s.hi > s.lo THEN least(floor((v.v - s.lo) / ((s.hi - s.lo) / 10)) + 1, 10) ELSE 1 END AS bin FROM v, s),
bins AS (SELECT unnest(range(1, CASE WHEN hi > lo THEN 11 ELSE 2 END)) AS bin, lo, hi FROM s WHERE n > 0)
SELECT bins.bin::INT AS bin,
       CASE WHEN hi > lo THEN lo + (bins.bin - 1) * (hi - lo) / 10 ELSE lo END AS lower,
       CASE WHEN hi > lo THEN CASE WHEN bins.bin = 10 THEN hi ELSE lo + bins.bin * (hi - lo) / 10 END ELSE lo END AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin) AS deals
FROM bins
