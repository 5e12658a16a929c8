SELECT n_anomalies, n_total,
       CASE WHEN n_total > 0 THEN 100.0 * n_anomalies / n_total END AS rate_pct,
       CASE WHEN n_total = 0 THEN NULL
            WHEN 100.0 * n_anomalies / n_total > 20 THEN 'High'
            WHEN 100.0 * n_anomalies / n_total > 10 THEN 'Moderate' ELSE 'Low' END AS rating
FROM (SELECT count(*) FILTER (WHERE anomaly_type <> 'Normal') AS n_anomalies, count(*) AS n_total FROM flagged)
