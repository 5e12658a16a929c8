SELECT column_name, n_missing, CASE WHEN n_missing = 0 THEN 'Good' ELSE 'Needs attention' END AS status
FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE fsq_id IS NULL) AS fsq_id,
         count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE latitude IS NULL OR lower(latitude::VARCHAR) = 'nan') AS latitude,
         count(*) FILTER (WHERE longitude IS NULL OR lower(longitude::VARCHAR) = 'nan') AS longitude,
         count(*) FILTER (WHERE category_id IS NULL) AS category_id,
         count(*) FILTER (WHERE category_name IS NULL) AS category_name,
         count(*) FILTER (WHERE address IS NULL) AS address,
         count(*) FILTER (WHERE locality IS NULL) AS locality,
         count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE postcode IS NULL) AS postcode,
         count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE date_refreshed IS NULL) AS date_refreshed,
         count(*) FILTER (WHERE dt IS NULL) AS dt,
         count(*) FILTER (WHERE category_group IS NULL) AS category_group
  FROM integrated
) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
