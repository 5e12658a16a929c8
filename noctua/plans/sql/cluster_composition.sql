SELECT c.cluster, g.category_group,
       100.0 * (SELECT count(*) FROM clustered x WHERE x.cluster = c.cluster AND x.category_group = g.category_group)
       / c.size AS pct
FROM (SELECT cluster, count(*) AS size FROM clustered GROUP BY cluster) c,
     (SELECT DISTINCT category_group FROM clustered) g
