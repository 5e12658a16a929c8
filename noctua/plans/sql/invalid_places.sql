SELECT fsq_id, name, latitude, longitude, dt,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR lower(latitude::VARCHAR) = 'nan'
                 OR lower(longitude::VARCHAR) = 'nan' THEN 'missing_coordinate'
            ELSE 'out_of_range' END AS reason
FROM cur
WHERE latitude IS NULL OR longitude IS NULL OR lower(latitude::VARCHAR) = 'nan' OR lower(longitude::VARCHAR) = 'nan'
   OR abs(latitude) > 90 OR abs(longitude) > 180
