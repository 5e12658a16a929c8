SELECT fsq_id, luminosity,
       sqrt((longitude - cx) * (longitude - cx) + (latitude - cy) * (latitude - cy)) AS distance
FROM integrated, (SELECT avg(longitude) AS cx, avg(latitude) AS cy FROM integrated)
