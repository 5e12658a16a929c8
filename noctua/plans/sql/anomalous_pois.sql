SELECT fsq_id, name, latitude, longitude, category_group, luminosity, anomaly_type
FROM flagged WHERE anomaly_type <> 'Normal'
