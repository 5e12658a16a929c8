, everywhere AS (
  SELECT c.fsq_id, s.tile_id, floor((s.north - c.latitude) / s.dy)::INTEGER AS px_row,
         floor((c.longitude - s.west) / s.dx)::INTEGER AS px_col,
         CASE WHEN c.category_name IN ('Restaurant', 'Shop', 'Hotel', 'Gas Station') THEN 'Commercial'
              WHEN c.category_name IN ('Hospital', 'Pharmacy', 'Bank', 'ATM') THEN 'Essential Services'
              WHEN c.category_name = 'School' THEN 'Education' WHEN c.category_name = 'Park' THEN 'Recreation'
              ELSE 'Other' END AS category_group
  FROM cur c JOIN scenes s
    ON floor((c.longitude - s.west) / s.dx) BETWEEN 0 AND s.width - 1
   AND floor((s.north - c.latitude) / s.dy) BETWEEN 0 AND s.height - 1
  WHERE lower(c.latitude::VARCHAR) <> 'nan' AND lower(c.longitude::VARCHAR) <> 'nan'
), valid AS (
  SELECT * FROM pix WHERE value IS NOT NULL
)
, cells AS (
  SELECT v.tile_id, v.px_row, v.px_col, v.value, count(e.fsq_id) AS n_places
  FROM valid v LEFT JOIN everywhere e USING (tile_id, px_row, px_col) GROUP BY ALL
), edges AS (
  SELECT quantile_cont(value, 0.8) AS tl, quantile_cont(n_places, 0.8) FILTER (n_places > 0) AS tn FROM cells
)
SELECT c.tile_id, c.px_row, c.px_col, s.north - (c.px_row + 0.5) * s.dy AS latitude,
       s.west + (c.px_col + 0.5) * s.dx AS longitude, c.value AS light, c.n_places,
       CASE WHEN c.value >= tl THEN 'Lit, few places' ELSE 'Many places, dim' END AS gap
FROM cells c JOIN scenes s USING (tile_id), edges
WHERE (c.value >= tl) <> coalesce(c.n_places > 0 AND c.n_places >= tn, FALSE)
