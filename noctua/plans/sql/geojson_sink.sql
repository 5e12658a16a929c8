SELECT fsq_id, name, latitude, longitude, category_name, category_group, date_refreshed FROM integrated
