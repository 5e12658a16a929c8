, e AS (SELECT CASE WHEN min(luminosity) = max(luminosity) THEN min(luminosity) - 0.5 ELSE min(luminosity) END AS lo,
               CASE WHEN min(luminosity) = max(luminosity) THEN max(luminosity) + 0.5 ELSE max(luminosity) END AS hi
        FROM integrated),
b AS (SELECT bin, lo, (hi - lo) / 30.0 AS w FROM e, range(1, 31) r(bin))
SELECT g.category_group, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS "left", b.lo + b.bin * b.w AS "right",
       (SELECT count(*) FROM integrated i WHERE i.category_group = g.category_group
          AND least(CAST(floor((i.luminosity - b.lo) / b.w) AS INTEGER) + 1, 30) = b.bin) AS count
FROM b, (SELECT DISTINCT category_group FROM integrated) g
