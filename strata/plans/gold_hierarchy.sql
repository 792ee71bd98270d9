WITH RECURSIVE walk(chain_id, creature_id, stage, path) AS (
  SELECT DISTINCT chain_id, from_creature, CAST(0 AS BIGINT), [from_creature]
  FROM silver_chains
  WHERE from_creature IS NOT NULL
    AND from_creature NOT IN (SELECT to_creature FROM silver_chains WHERE to_creature IS NOT NULL)
  UNION ALL
  SELECT e.chain_id, e.to_creature, w.stage + 1,
         CASE WHEN e.to_creature IS NULL THEN w.path ELSE list_append(w.path, e.to_creature) END
  FROM walk AS w
  JOIN silver_chains AS e ON e.from_creature = w.creature_id
  WHERE w.creature_id IS NOT NULL
    AND (e.to_creature IS NULL OR NOT list_contains(w.path, e.to_creature))
)
SELECT w.chain_id, w.creature_id, s.species_name, w.stage
FROM walk AS w
LEFT JOIN silver_species AS s ON s.creature_id = w.creature_id
