SELECT creature_id, ability_name, is_hidden, slot, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY creature_id, ability_name ORDER BY fetched_at DESC NULLS LAST, is_hidden ASC NULLS LAST, slot ASC NULLS LAST) AS rn
  FROM creature_abilities
) AS t
WHERE rn = 1
