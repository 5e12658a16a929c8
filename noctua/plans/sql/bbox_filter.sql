SELECT fsq_id, latitude, longitude, category_name FROM study
