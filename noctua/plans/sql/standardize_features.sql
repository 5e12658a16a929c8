SELECT fsq_id, z_luminosity, z_x, z_y FROM zfeat
