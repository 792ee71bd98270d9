WITH RECURSIVE e AS (
  SELECT DISTINCT chain_id, from_creature AS u, to_creature AS v
  FROM silver_chains WHERE from_creature IS NOT NULL AND to_creature IS NOT NULL
), reach(chain_id, start, node) AS (
  SELECT chain_id, u, v FROM e
  UNION
  SELECT r.chain_id, r.start, e.v FROM reach AS r JOIN e ON e.chain_id = r.chain_id AND e.u = r.node
)
SELECT DISTINCT chain_id, start AS creature_id FROM reach WHERE start = node
