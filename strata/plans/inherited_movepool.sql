WITH RECURSIVE links AS (
  SELECT DISTINCT from_creature, to_creature
  FROM silver_chains
  WHERE from_creature IS NOT NULL AND to_creature IS NOT NULL
), walk AS (
  SELECT to_creature AS creature_id, from_creature AS ancestor, 1 AS back, [to_creature, from_creature] AS seen
  FROM links
  WHERE from_creature <> to_creature
  UNION ALL
  SELECT w.creature_id, l.from_creature, w.back + 1, list_append(w.seen, l.from_creature)
  FROM walk AS w
  JOIN links AS l ON l.to_creature = w.ancestor
  WHERE NOT list_contains(w.seen, l.from_creature)
)
SELECT creature_id, move_name, CAST(min(back) AS INTEGER) AS evolutions_back
FROM (
  SELECT creature_id, move_name, 0 AS back FROM silver_moves
  UNION ALL
  SELECT w.creature_id, m.move_name, w.back
  FROM walk AS w
  JOIN silver_moves AS m ON m.creature_id = w.ancestor
) AS known
GROUP BY creature_id, move_name
