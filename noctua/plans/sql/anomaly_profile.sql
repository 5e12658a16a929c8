SELECT f.anomaly_type, count(*) AS n, avg(luminosity) AS mean_luminosity,
       quantile_cont(luminosity, 0.5) AS median_luminosity,
       (SELECT category_group FROM flagged x WHERE x.anomaly_type = f.anomaly_type
        GROUP BY category_group ORDER BY count(*) DESC, category_group LIMIT 1) AS dominant_group
FROM flagged f GROUP BY f.anomaly_type
