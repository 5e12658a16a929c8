SELECT CAST(row_number() OVER (ORDER BY avg(luminosity) DESC, category_group) AS INTEGER) AS rank,
       category_group, count(*) AS n, avg(luminosity) AS mean_luminosity
FROM integrated GROUP BY category_group
