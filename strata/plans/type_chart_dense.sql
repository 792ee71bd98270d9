SELECT a.attacker, d.defender,
       coalesce(r.damage_multiplier, CAST(1.0 AS DOUBLE)) AS damage_multiplier
FROM (SELECT DISTINCT source AS attacker FROM silver_relations) AS a
CROSS JOIN (
  SELECT type_name AS defender FROM silver_types
  UNION
  SELECT target FROM silver_relations WHERE target <> 'none'
) AS d
LEFT JOIN silver_relations AS r ON r.source = a.attacker AND r.target = d.defender
