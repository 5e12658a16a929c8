, m AS (SELECT max(luminosity) AS m FROM integrated),
i AS (SELECT fsq_id, luminosity, CASE WHEN m > 0 THEN least(greatest(luminosity / m, 0.0), 1.0) END AS intensity, m
      FROM integrated, m)
SELECT fsq_id, luminosity, intensity,
       CASE WHEN m > 0 THEN '#' || lpad(lower(hex(CAST(floor(255.0 * intensity) AS BIGINT))), 2, '0')
                              || lpad(lower(hex(CAST(floor(255.0 * (1.0 - intensity)) AS BIGINT))), 2, '0') || '00'
            ELSE '#888888' END AS color
FROM i
