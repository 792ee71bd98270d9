SELECT chain_id, from_creature, to_creature, min_level, trigger, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id, from_creature, to_creature ORDER BY fetched_at DESC NULLS LAST, min_level ASC NULLS LAST, trigger ASC NULLS LAST) AS rn
  FROM evolution_edges
) AS t
WHERE rn = 1
