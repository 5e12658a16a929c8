SELECT count(*) AS n_points, count(DISTINCT (latitude, longitude)) AS n_locations,
       count(*) - count(DISTINCT (latitude, longitude)) AS n_duplicates,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM study GROUP BY latitude, longitude)) AS max_per_location
FROM study
