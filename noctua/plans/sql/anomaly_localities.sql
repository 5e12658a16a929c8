, per AS (
  SELECT locality, count(*) AS n_points,
         count(*) FILTER (anomaly_type = 'High Light, Non-Commercial') AS n_bright,
         count(*) FILTER (anomaly_type = 'Low Light, Commercial') AS n_dark,
         avg(latitude) FILTER (anomaly_type <> 'Normal') AS latitude,
         avg(longitude) FILTER (anomaly_type <> 'Normal') AS longitude
  FROM flagged WHERE regexp_matches(locality, '[^ \t\n\r\f\v]') GROUP BY locality
)
SELECT locality, rank() OVER (ORDER BY 100 * (n_bright + n_dark) / n_points DESC)::INTEGER AS rank,
       n_points, n_bright, n_dark, 100 * (n_bright + n_dark) / n_points AS share_pct, latitude, longitude
FROM per
