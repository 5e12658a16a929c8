, b AS (SELECT * FROM box), w AS (
  SELECT s.*, greatest(CAST(floor((b.west - s.west) / s.dx) AS BIGINT), 0) AS c0,
         least(CAST(ceil((b.east - s.west) / s.dx) AS BIGINT) - 1, s.width - 1) AS c1,
         greatest(CAST(floor((s.north - b.north) / s.dy) AS BIGINT), 0) AS r0,
         least(CAST(ceil((s.north - b.south) / s.dy) AS BIGINT) - 1, s.height - 1) AS r1,
         b.south AS bs, b.north AS bn, b.west AS bw, b.east AS be
  FROM scenes s, b),
c AS (
  SELECT CASE WHEN w.north - (p.px_row + 0.5) * w.dy BETWEEN w.bs AND w.bn
               AND w.west + (p.px_col + 0.5) * w.dx BETWEEN w.bw AND w.be THEN p.value END AS value
  FROM pix p JOIN w USING (tile_id)
  WHERE p.px_row BETWEEN w.r0 AND w.r1 AND p.px_col BETWEEN w.c0 AND w.c1),
rs AS (
  SELECT CAST(count(value) AS DOUBLE) AS "count", min(value) AS "min", max(value) AS "max", avg(value) AS mean,
         stddev_pop(value) AS std, quantile_cont(value, 0.5) AS median, sum(value) AS "sum",
         quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25,
         quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
         quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
  FROM c),
cl AS (SELECT category_group, CAST(count(*) AS DOUBLE) AS n, avg(luminosity) AS mean_luminosity,
              quantile_cont(luminosity, 0.5) AS median_luminosity FROM integrated GROUP BY category_group)
SELECT 'raster' AS section, metric, value FROM (UNPIVOT rs ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT category_group AS section, metric, value
FROM (UNPIVOT cl ON n, mean_luminosity, median_luminosity INTO NAME metric VALUE value)
