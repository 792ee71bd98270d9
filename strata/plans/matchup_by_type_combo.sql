SELECT s.type_set, e.attacker, max(e.final_damage_multiplier) AS final_damage_multiplier,
       count(DISTINCT e.creature_id) AS n_creatures
FROM gold_effectiveness AS e
JOIN (
  SELECT creature_id, list_sort(list(DISTINCT type_name)) AS type_set
  FROM silver_types GROUP BY creature_id
) AS s ON s.creature_id = e.creature_id
GROUP BY s.type_set, e.attacker
