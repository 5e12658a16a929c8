, p AS (SELECT min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat,
               max(latitude) AS max_lat FROM study),
r AS (SELECT min(west) AS r_west, max(west + width * dx) AS r_east, min(north - height * dy) AS r_south,
             max(north) AS r_north FROM scenes)
SELECT p.*, r.*, CASE WHEN p.min_lon IS NULL THEN NULL
                      ELSE r_west <= min_lon AND max_lon <= r_east AND r_south <= min_lat AND max_lat <= r_north END AS inside
FROM p, r
