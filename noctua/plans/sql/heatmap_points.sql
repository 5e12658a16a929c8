SELECT fsq_id, latitude AS lat, longitude AS lon, luminosity AS weight FROM integrated WHERE luminosity > 0
