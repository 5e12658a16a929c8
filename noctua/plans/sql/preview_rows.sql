SELECT CAST(row_number() OVER (ORDER BY fsq_id) AS INTEGER) AS rank, fsq_id, name, category_group, luminosity
FROM integrated ORDER BY fsq_id LIMIT 10
