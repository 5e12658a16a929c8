SELECT tile_id, count(*) AS total, count(value) AS valid, 100.0 * count(value) / count(*) AS coverage_pct,
       min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_pop(value) AS std,
       count(*) FILTER (WHERE value = 0) AS n_zero, count(*) FILTER (WHERE value < 0) AS n_negative,
       count(*) FILTER (WHERE value > 100) AS n_above_100
FROM pix GROUP BY tile_id
