SELECT fsq_id, category_name,
       CASE WHEN category_name IN ('Restaurant', 'Shop', 'Hotel', 'Gas Station') THEN 'Commercial'
            WHEN category_name IN ('Hospital', 'Pharmacy', 'Bank', 'ATM') THEN 'Essential Services'
            WHEN category_name = 'School' THEN 'Education'
            WHEN category_name = 'Park' THEN 'Recreation' ELSE 'Other' END AS category_group
FROM cur
