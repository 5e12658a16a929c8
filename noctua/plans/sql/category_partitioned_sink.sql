SELECT fsq_id, coalesce(lower(replace(replace(category_group, ' ', '_'), '/', '_')), 'unknown') AS slug,
       category_group, luminosity
FROM integrated
