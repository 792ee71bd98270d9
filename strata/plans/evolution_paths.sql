WITH RECURSIVE roots AS (
  SELECT DISTINCT chain_id, from_creature AS root FROM silver_chains
  WHERE from_creature IS NOT NULL
    AND from_creature NOT IN (SELECT to_creature FROM silver_chains WHERE to_creature IS NOT NULL)
), e AS (
  SELECT DISTINCT from_creature AS u, to_creature AS v FROM silver_chains
  WHERE from_creature IS NOT NULL AND to_creature IS NOT NULL
), p(chain_id, path, last) AS (
  SELECT chain_id, [root], root FROM roots
  UNION ALL
  SELECT p.chain_id, list_append(p.path, e.v), e.v
  FROM p JOIN e ON e.u = p.last WHERE NOT list_contains(p.path, e.v)
), maximal AS (
  SELECT DISTINCT chain_id, path FROM p
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.u = p.last AND NOT list_contains(p.path, e.v))
), named AS (
  SELECT m.chain_id, m.path, i, coalesce(s.species_name, '?') AS nm
  FROM maximal AS m, unnest(range(1, len(m.path) + 1)) AS u(i)
  LEFT JOIN silver_species AS s ON s.creature_id = m.path[i]
)
SELECT chain_id, path, CAST(len(path) - 1 AS INTEGER) AS n_edges,
       string_agg(nm, ' -> ' ORDER BY i) AS path_names
FROM named GROUP BY chain_id, path
