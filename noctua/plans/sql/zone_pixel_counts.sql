, z AS (SELECT value, CAST(CASE WHEN value IS NULL THEN 0 WHEN value <= 1 THEN 1 WHEN value <= 5 THEN 2
                            WHEN value <= 15 THEN 3 WHEN value <= 35 THEN 4 ELSE 5 END AS TINYINT) AS zone FROM pix)
SELECT zone, count(*) AS n_pixels, avg(value) AS mean_value, 100.0 * count(*) / (SELECT count(*) FROM pix) AS pct
FROM z GROUP BY zone
