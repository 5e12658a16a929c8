SELECT tile_id, px_row, px_col, value,
       CAST(CASE WHEN value IS NULL THEN 0 WHEN value <= 1 THEN 1 WHEN value <= 5 THEN 2
                 WHEN value <= 15 THEN 3 WHEN value <= 35 THEN 4 ELSE 5 END AS TINYINT) AS zone,
       CASE WHEN value IS NULL THEN NULL WHEN value <= 1 THEN 'Very Low' WHEN value <= 5 THEN 'Low'
            WHEN value <= 15 THEN 'Medium' WHEN value <= 35 THEN 'High' ELSE 'Very High' END AS zone_name
FROM pix
