, q AS (SELECT category_group AS grp, count(*) AS n, quantile_cont(luminosity, 0.25) AS q1,
               quantile_cont(luminosity, 0.5) AS median, quantile_cont(luminosity, 0.75) AS q3
        FROM integrated GROUP BY category_group)
SELECT 'category_group' AS grouped_by, q.grp, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(i.luminosity) FILTER (WHERE i.luminosity >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(i.luminosity) FILTER (WHERE i.luminosity <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE i.luminosity < q.q1 - 1.5 * (q.q3 - q.q1) OR i.luminosity > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN integrated i ON i.category_group = q.grp
GROUP BY q.grp, q.n, q.q1, q.median, q.q3
