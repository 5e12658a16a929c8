SELECT zone, category_group, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY zone) AS pct_of_zone,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY category_group) AS pct_of_group
FROM integrated GROUP BY zone, category_group
