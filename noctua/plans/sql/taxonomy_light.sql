, labelled AS (
  SELECT i.luminosity, c.level, c.category_label, split_part(c.category_label, ' > ', 1) AS top
  FROM integrated i LEFT JOIN place_categories c USING (category_id)
), entries AS (
  SELECT 0 AS level, 'Unclassified' AS category_label, luminosity FROM labelled WHERE category_label IS NULL
  UNION ALL SELECT 1, top, luminosity FROM labelled WHERE category_label IS NOT NULL
  UNION ALL SELECT 2, category_label, luminosity FROM labelled WHERE level = 2
)
SELECT level, category_label, count(*) AS n, avg(luminosity) AS mean_luminosity,
       quantile_cont(luminosity, 0.5) AS median_luminosity
FROM entries GROUP BY level, category_label
