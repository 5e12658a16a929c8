SELECT count(*) AS total_pois, count(DISTINCT category_group) AS n_groups,
       least(5, count(DISTINCT (z_luminosity, z_x, z_y))) AS n_clusters,
       count(DISTINCT anomaly_type) AS n_anomaly_types,
       avg(luminosity) AS lum_mean, quantile_cont(luminosity, 0.5) AS lum_median,
       stddev_samp(luminosity) AS lum_std, min(luminosity) AS lum_min, max(luminosity) AS lum_max,
       count(*) FILTER (WHERE luminosity = 0) AS zero_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE luminosity = 0) / count(*) END AS zero_pct,
       min(longitude) AS min_lon, min(latitude) AS min_lat, max(longitude) AS max_lon, max(latitude) AS max_lat
FROM zfeat
