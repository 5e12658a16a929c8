SELECT count(*) FILTER (WHERE luminosity = 0) AS n_zero, count(*) FILTER (WHERE value IS NULL) AS n_no_pixel,
       count(*) AS n_total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE luminosity = 0) / count(*) END AS zero_pct
FROM integrated
