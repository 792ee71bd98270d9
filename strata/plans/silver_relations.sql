SELECT source, target, damage_multiplier, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, target ORDER BY fetched_at DESC NULLS LAST, damage_multiplier ASC NULLS LAST) AS rn
  FROM type_relations
) AS t
WHERE rn = 1
