, b AS (SELECT * FROM box), w AS (
  SELECT s.tile_id, greatest(CAST(floor((b.west - s.west) / s.dx) AS BIGINT), 0) AS c0,
         least(CAST(ceil((b.east - s.west) / s.dx) AS BIGINT) - 1, s.width - 1) AS c1,
         greatest(CAST(floor((s.north - b.north) / s.dy) AS BIGINT), 0) AS r0,
         least(CAST(ceil((s.north - b.south) / s.dy) AS BIGINT) - 1, s.height - 1) AS r1
  FROM scenes s, b)
SELECT i.category_group, i.tile_id, i.px_row, i.px_col, 1 AS present, count(*) AS poi_count
FROM integrated i JOIN w USING (tile_id)
WHERE i.px_row BETWEEN w.r0 AND w.r1 AND i.px_col BETWEEN w.c0 AND w.c1
GROUP BY i.category_group, i.tile_id, i.px_row, i.px_col
