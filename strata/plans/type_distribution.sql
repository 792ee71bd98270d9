SELECT type_name, count(DISTINCT creature_id) AS n
FROM silver_types
GROUP BY type_name
