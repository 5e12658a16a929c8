, s22 AS (SELECT * FROM light_tiles WHERE year = 2022),
p22 AS (
  SELECT DISTINCT l.tile_id, l.px_row, l.px_col,
         CASE WHEN lower(l.value::VARCHAR) = 'nan' OR (s.nodata IS NOT NULL AND lower(s.nodata::VARCHAR) <> 'nan' AND l.value = s.nodata)
              THEN NULL ELSE l.value END AS value
  FROM light_pixels l JOIN s22 s USING (tile_id)
), l22 AS (
  SELECT st.fsq_id, s.tile_id,
         CAST(floor((s.north - st.latitude) / s.dy) AS INTEGER) AS px_row,
         CAST(floor((st.longitude - s.west) / s.dx) AS INTEGER) AS px_col
  FROM study st LEFT JOIN s22 s
    ON floor((st.longitude - s.west) / s.dx) >= 0 AND floor((st.longitude - s.west) / s.dx) < s.width
   AND floor((s.north - st.latitude) / s.dy) >= 0 AND floor((s.north - st.latitude) / s.dy) < s.height
), b AS (
  SELECT l22.fsq_id, coalesce(p22.value, 0.0) AS lum_before
  FROM l22 LEFT JOIN p22 ON p22.tile_id = l22.tile_id AND p22.px_row = l22.px_row AND p22.px_col = l22.px_col
)
SELECT i.category_group, count(*) AS n, avg(b.lum_before) AS mean_before, avg(i.luminosity) AS mean_after,
       avg(i.luminosity) - avg(b.lum_before) AS mean_change,
       count(*) FILTER (WHERE i.luminosity > b.lum_before) AS n_brighter,
       count(*) FILTER (WHERE i.luminosity < b.lum_before) AS n_darker
FROM integrated i JOIN b USING (fsq_id) GROUP BY i.category_group
