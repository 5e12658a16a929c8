SELECT fsq_id, name, latitude, longitude, category_id, category_name, address, locality, region,
       postcode, country, date_refreshed, dt
FROM places WHERE dt = (SELECT max(dt) FROM places)
