SELECT creature_id, type_name, slot, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY creature_id, type_name ORDER BY fetched_at DESC NULLS LAST, slot ASC NULLS LAST) AS rn
  FROM creature_types
) AS t
WHERE rn = 1
