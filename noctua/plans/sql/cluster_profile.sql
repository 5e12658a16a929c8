SELECT c.cluster, count(*) AS n,
       round_even(avg(luminosity), 3) AS mean, round_even(stddev_samp(luminosity), 3) AS std,
       round_even(quantile_cont(luminosity, 0.5), 3) AS median,
       (SELECT category_group FROM clustered x WHERE x.cluster = c.cluster
        GROUP BY category_group ORDER BY count(*) DESC, category_group LIMIT 1) AS modal_group
FROM clustered c GROUP BY c.cluster
