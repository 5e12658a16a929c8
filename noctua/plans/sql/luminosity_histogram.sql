, vals AS (SELECT luminosity AS v FROM integrated),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(v) AS n
      FROM vals HAVING count(v) > 0),
b AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 30.0) AS "left", lo + bin * ((hi - lo) / 30.0) AS "right",
             (hi - lo) / 30.0 AS w, n, lo FROM e, range(1, 31) r(bin))
SELECT 'points' AS source, CAST(b.bin AS INTEGER) AS bin, b."left", b."right",
       (SELECT count(*) FROM vals WHERE least(CAST(floor((v - b.lo) / b.w) AS INTEGER) + 1, 30) = b.bin) AS count,
       (SELECT count(*) FROM vals WHERE least(CAST(floor((v - b.lo) / b.w) AS INTEGER) + 1, 30) = b.bin) / (b.n * b.w) AS density
FROM b
