SELECT fsq_id, luminosity,
       CAST(category_group = 'Commercial' AS INTEGER) AS is_commercial,
       CAST(category_group = 'Education' AS INTEGER) AS is_education,
       CAST(category_group = 'Essential Services' AS INTEGER) AS is_essential_services,
       CAST(category_group = 'Other' AS INTEGER) AS is_other,
       CAST(category_group = 'Recreation' AS INTEGER) AS is_recreation
FROM integrated
