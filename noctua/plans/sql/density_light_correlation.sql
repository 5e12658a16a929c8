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
, held AS (
  SELECT e.* FROM everywhere e JOIN valid USING (tile_id, px_row, px_col)
), grouped AS (
  SELECT category_group, tile_id, px_row, px_col FROM held UNION ALL SELECT 'All', tile_id, px_row, px_col FROM held
), counts AS (
  SELECT g.category_group, v.value, count(h.tile_id) AS places
  FROM (SELECT DISTINCT category_group FROM grouped) g CROSS JOIN valid v
  LEFT JOIN grouped h ON h.category_group = g.category_group AND h.tile_id = v.tile_id AND h.px_row = v.px_row AND h.px_col = v.px_col
  GROUP BY g.category_group, v.tile_id, v.px_row, v.px_col, v.value
), per AS (
  SELECT category_group, count(*) AS n_cells, sum(places)::BIGINT AS n_places, corr(places, value) AS r
  FROM counts GROUP BY category_group
)
SELECT category_group, n_cells, n_places, r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.5 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM per
