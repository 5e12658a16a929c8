SELECT fsq_id, category_group, luminosity, threshold, high_luminosity, anomaly_type FROM flagged
