SELECT fsq_id, category_group, latitude, longitude, luminosity, t AS threshold
FROM integrated, (SELECT quantile_cont(luminosity, 0.8) AS t FROM integrated)
WHERE luminosity >= t
