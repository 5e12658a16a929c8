, valid AS (
  SELECT * FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND lower(latitude::VARCHAR) <> 'nan' AND lower(longitude::VARCHAR) <> 'nan'
), inarea AS (
  SELECT a.area_id, v.* FROM valid v JOIN study_areas a
    ON v.latitude BETWEEN a.south AND a.north AND v.longitude BETWEEN a.west AND a.east
), loc AS (
  SELECT ia.area_id, ia.fsq_id, ia.category_name, s.tile_id,
         CAST(floor((s.north - ia.latitude) / s.dy) AS INTEGER) AS px_row,
         CAST(floor((ia.longitude - s.west) / s.dx) AS INTEGER) AS px_col
  FROM inarea ia LEFT JOIN scenes s
    ON floor((ia.longitude - s.west) / s.dx) >= 0 AND floor((ia.longitude - s.west) / s.dx) < s.width
   AND floor((s.north - ia.latitude) / s.dy) >= 0 AND floor((s.north - ia.latitude) / s.dy) < s.height
), lum AS (
  SELECT loc.area_id,
         CASE WHEN loc.category_name IN ('Restaurant', 'Shop', 'Hotel', 'Gas Station') THEN 'Commercial'
              WHEN loc.category_name IN ('Hospital', 'Pharmacy', 'Bank', 'ATM') THEN 'Essential Services'
              WHEN loc.category_name = 'School' THEN 'Education'
              WHEN loc.category_name = 'Park' THEN 'Recreation' ELSE 'Other' END AS category_group,
         coalesce(px.value, 0.0) AS luminosity
  FROM loc LEFT JOIN pix px ON px.tile_id = loc.tile_id AND px.px_row = loc.px_row AND px.px_col = loc.px_col
)
SELECT area_id, category_group, count(*) AS n, avg(luminosity) AS mean_luminosity,
       quantile_cont(luminosity, 0.5) AS median_luminosity
FROM lum GROUP BY area_id, category_group
