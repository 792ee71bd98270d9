WITH threats AS (
  SELECT DISTINCT t.creature_id AS strong, f.creature_id AS weak
  FROM silver_types AS t
  JOIN gold_effectiveness AS f ON f.attacker = t.type_name
  WHERE f.final_damage_multiplier > 1
), ranked AS (
  SELECT d.creature_id, d.species_name,
         row_number() OVER (PARTITION BY d.creature_id ORDER BY c.bst DESC, c.creature_id) AS ranking,
         c.creature_id AS counter_id, c.species_name AS counter_name, c.bst AS counter_bst
  FROM threats AS x
  JOIN gold_profile AS d ON d.creature_id = x.weak
  JOIN gold_profile AS c ON c.creature_id = x.strong
  WHERE c.bst IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM threats AS y WHERE y.strong = x.weak AND y.weak = x.strong)
)
SELECT * FROM ranked WHERE ranking <= 5
