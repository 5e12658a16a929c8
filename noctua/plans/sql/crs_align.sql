SELECT fsq_id, latitude, longitude, 6378137.0 * radians(longitude) AS x,
       6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
FROM study
