SELECT anomaly_type, category_group,
       CAST(dense_rank() OVER (PARTITION BY anomaly_type ORDER BY category_group) - 1 AS INTEGER) AS code,
       count(*) AS n
FROM flagged GROUP BY anomaly_type, category_group
