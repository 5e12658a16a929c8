SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category_group) AS INTEGER) AS rank,
         category_group, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM integrated) AS pct
  FROM integrated GROUP BY category_group) WHERE rank <= 3
