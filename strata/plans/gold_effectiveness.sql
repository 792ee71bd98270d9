SELECT t.creature_id, a.attacker,
       CAST(round(product(coalesce(r.damage_multiplier, CAST(1.0 AS DOUBLE))), 2) AS DOUBLE)
         AS final_damage_multiplier
FROM silver_types AS t
CROSS JOIN (SELECT DISTINCT source AS attacker FROM silver_relations) AS a
LEFT JOIN silver_relations AS r ON r.source = a.attacker AND r.target = t.type_name
GROUP BY t.creature_id, a.attacker
