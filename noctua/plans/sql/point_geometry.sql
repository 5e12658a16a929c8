SELECT fsq_id, {'type': 'Point', 'coordinates': [longitude, latitude]} AS geometry
FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND lower(latitude::VARCHAR) <> 'nan' AND lower(longitude::VARCHAR) <> 'nan'
