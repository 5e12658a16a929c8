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
q AS (
  SELECT count(*) FILTER (WHERE fsq_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL
                           OR category_id IS NULL OR category_name IS NULL OR address IS NULL OR locality IS NULL
                           OR region IS NULL OR postcode IS NULL OR country IS NULL OR date_refreshed IS NULL
                           OR dt IS NULL) AS bad,
         count(*) AS total_records, count(DISTINCT category_group) AS categories
  FROM integrated)
SELECT q.total_records, q.categories, 'EPSG:4326' AS coordinate_system,
       CASE WHEN q.bad = 0 THEN 'Good' ELSE 'Needs attention' END AS data_quality,
       (SELECT count(*) FROM c) AS total_pixels, (SELECT count(value) FROM c) AS valid_pixels,
       (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(value) / count(*) END FROM c) AS coverage_percent,
       (SELECT min(value) FROM c) AS pixel_min, (SELECT max(value) FROM c) AS pixel_max,
       (SELECT avg(value) FROM c) AS pixel_mean
FROM q
