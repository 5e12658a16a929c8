SELECT cluster,
       count(*) FILTER (WHERE anomaly_type = 'Normal') AS normal,
       count(*) FILTER (WHERE anomaly_type = 'High Light, Non-Commercial') AS high_light_non_commercial,
       count(*) FILTER (WHERE anomaly_type = 'Low Light, Commercial') AS low_light_commercial
FROM clustered GROUP BY cluster
