SELECT min_lon, min_lat, max_lon, max_lat,
       (max_lon - min_lon) * 111.0 * cos(radians(min_lat)) AS width_km,
       (max_lat - min_lat) * 111.0 AS height_km
FROM (SELECT min(longitude) AS min_lon, min(latitude) AS min_lat,
             max(longitude) AS max_lon, max(latitude) AS max_lat FROM study)
