-- Shared inputs, as DuckDB SQL over the tables registered as views:
-- current places, study points of the default box, the 2023 scene set, its
-- distinct normalised pixels, and the integrated points (pixel, luminosity,
-- category group, zone). NaN is tested on the text form of the number:
-- DuckDB folds isnan() on Parquet columns from file statistics that omit NaN.
WITH cur AS (
  SELECT DISTINCT p.*
  FROM places p
  JOIN (SELECT fsq_id, max(dt) AS dt FROM places GROUP BY fsq_id) m USING (fsq_id, dt)
), box AS (
  SELECT south, north, west, east FROM study_areas WHERE area_id = 1
), study AS (
  SELECT c.* FROM cur c, box b
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
    AND lower(c.latitude::VARCHAR) <> 'nan' AND lower(c.longitude::VARCHAR) <> 'nan'
    AND c.latitude BETWEEN b.south AND b.north
    AND c.longitude BETWEEN b.west AND b.east
), scenes AS (
  SELECT * FROM light_tiles WHERE year = 2023
), pix AS (
  SELECT DISTINCT l.tile_id, l.px_row, l.px_col,
         CASE WHEN lower(l.value::VARCHAR) = 'nan' OR (s.nodata IS NOT NULL AND lower(s.nodata::VARCHAR) <> 'nan' AND l.value = s.nodata)
              THEN NULL ELSE l.value END AS value
  FROM light_pixels l JOIN scenes s USING (tile_id)
), located AS (
  SELECT st.*, s.tile_id,
         CAST(floor((s.north - st.latitude) / s.dy) AS INTEGER) AS px_row,
         CAST(floor((st.longitude - s.west) / s.dx) AS INTEGER) AS px_col
  FROM study st LEFT JOIN scenes s
    ON floor((st.longitude - s.west) / s.dx) >= 0 AND floor((st.longitude - s.west) / s.dx) < s.width
   AND floor((s.north - st.latitude) / s.dy) >= 0 AND floor((s.north - st.latitude) / s.dy) < s.height
), integrated AS (
  SELECT lo.fsq_id, lo.name, lo.latitude, lo.longitude, lo.category_id, lo.category_name,
         lo.address, lo.locality, lo.region, lo.postcode, lo.country, lo.date_refreshed, lo.dt,
         CASE WHEN lo.category_name IN ('Restaurant', 'Shop', 'Hotel', 'Gas Station') THEN 'Commercial'
              WHEN lo.category_name IN ('Hospital', 'Pharmacy', 'Bank', 'ATM') THEN 'Essential Services'
              WHEN lo.category_name = 'School' THEN 'Education'
              WHEN lo.category_name = 'Park' THEN 'Recreation'
              ELSE 'Other' END AS category_group,
         CASE WHEN lo.tile_id IS NULL THEN NULL ELSE lo.tile_id END AS tile_id,
         CASE WHEN lo.tile_id IS NULL THEN NULL ELSE lo.px_row END AS px_row,
         CASE WHEN lo.tile_id IS NULL THEN NULL ELSE lo.px_col END AS px_col,
         px.value,
         coalesce(px.value, 0.0) AS luminosity,
         CAST(CASE WHEN px.value IS NULL THEN 0 WHEN px.value <= 1 THEN 1 WHEN px.value <= 5 THEN 2
                   WHEN px.value <= 15 THEN 3 WHEN px.value <= 35 THEN 4 ELSE 5 END AS TINYINT) AS zone
  FROM located lo
  LEFT JOIN pix px ON px.tile_id = lo.tile_id AND px.px_row = lo.px_row AND px.px_col = lo.px_col
), flagged AS (
  SELECT i.*, t.threshold, i.luminosity > t.threshold AS high_luminosity,
         CASE WHEN i.luminosity > t.threshold AND i.category_group <> 'Commercial' THEN 'High Light, Non-Commercial'
              WHEN NOT (i.luminosity > t.threshold) AND i.category_group = 'Commercial' THEN 'Low Light, Commercial'
              ELSE 'Normal' END AS anomaly_type
  FROM integrated i, (SELECT quantile_cont(luminosity, 0.5) AS threshold FROM integrated) t
), zstats AS (
  SELECT avg(luminosity) AS ml, stddev_pop(luminosity) AS sl,
         avg(longitude) AS mx, stddev_pop(longitude) AS sx,
         avg(latitude) AS my, stddev_pop(latitude) AS sy
  FROM integrated
), zfeat AS (
  SELECT f.*,
         CASE WHEN sl > 0 THEN (luminosity - ml) / sl ELSE 0.0 END AS z_luminosity,
         CASE WHEN sx > 0 THEN (longitude - mx) / sx ELSE 0.0 END AS z_x,
         CASE WHEN sy > 0 THEN (latitude - my) / sy ELSE 0.0 END AS z_y
  FROM flagged f, zstats
), centers AS (
  SELECT row_number() OVER (ORDER BY z.fsq_id) - 1 AS cid, z.z_luminosity AS cl, z.z_x AS cx, z.z_y AS cy
  FROM zfeat z
  JOIN (SELECT min(fsq_id) AS fsq_id FROM zfeat GROUP BY latitude, longitude ORDER BY 1 LIMIT 5) f USING (fsq_id)
), clustered AS (
  SELECT z.*, (SELECT c.cid FROM centers c
               ORDER BY (z.z_luminosity - c.cl) * (z.z_luminosity - c.cl) + (z.z_x - c.cx) * (z.z_x - c.cx)
                        + (z.z_y - c.cy) * (z.z_y - c.cy), c.cid LIMIT 1)::INTEGER AS cluster
  FROM zfeat z
)
