, b AS (SELECT * FROM box), w AS (
  SELECT s.*, greatest(CAST(floor((b.west - s.west) / s.dx) AS BIGINT), 0) AS c0,
         least(CAST(ceil((b.east - s.west) / s.dx) AS BIGINT) - 1, s.width - 1) AS c1,
         greatest(CAST(floor((s.north - b.north) / s.dy) AS BIGINT), 0) AS r0,
         least(CAST(ceil((s.north - b.south) / s.dy) AS BIGINT) - 1, s.height - 1) AS r1,
         b.south AS bs, b.north AS bn, b.west AS bw, b.east AS be
  FROM scenes s, b)
SELECT p.tile_id, p.px_row, p.px_col,
       CASE WHEN w.north - (p.px_row + 0.5) * w.dy BETWEEN w.bs AND w.bn
             AND w.west + (p.px_col + 0.5) * w.dx BETWEEN w.bw AND w.be THEN p.value END AS value,
       w.west + w.c0 * w.dx AS win_west, w.north - w.r0 * w.dy AS win_north
FROM pix p JOIN w USING (tile_id)
WHERE p.px_row BETWEEN w.r0 AND w.r1 AND p.px_col BETWEEN w.c0 AND w.c1
