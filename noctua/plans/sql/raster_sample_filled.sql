SELECT fsq_id, category_name, luminosity FROM integrated
