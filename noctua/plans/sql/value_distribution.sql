SELECT dimension, value, n, 100.0 * n / (SELECT count(*) FROM clustered) AS pct FROM (
  SELECT 'category_group' AS dimension, category_group AS value, count(*) AS n FROM clustered GROUP BY 2
  UNION ALL SELECT 'cluster', CAST(cluster AS VARCHAR), count(*) FROM clustered GROUP BY 2
  UNION ALL SELECT 'anomaly_type', anomaly_type, count(*) FROM clustered GROUP BY 2
)
