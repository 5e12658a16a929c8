, per AS (SELECT cluster, count(*) AS size, avg(luminosity) AS mean FROM clustered GROUP BY cluster),
sh AS (SELECT cluster, max(c) * 100.0 / sum(c) AS share
       FROM (SELECT cluster, category_group, count(*) AS c FROM clustered GROUP BY 1, 2) GROUP BY cluster),
s AS (SELECT * FROM per JOIN sh USING (cluster))
SELECT count(*) AS n_clusters, min(size) AS min_size, max(size) AS max_size,
       (SELECT cluster FROM s ORDER BY mean DESC, cluster LIMIT 1) AS brightest,
       (SELECT cluster FROM s ORDER BY mean, cluster LIMIT 1) AS darkest,
       (SELECT cluster FROM s ORDER BY share DESC, cluster LIMIT 1) AS most_homogeneous,
       max(share) AS homogeneity_pct
FROM s
