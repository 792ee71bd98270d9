SELECT s.creature_id, s.species_name, s.generation, s.color, s.shape, s.habitat,
       d.height, d.weight, d.base_experience, t.primary_type, t.secondary_type, b.bst
FROM silver_species AS s
LEFT JOIN silver_details AS d ON d.creature_id = s.creature_id
LEFT JOIN (
  SELECT creature_id,
         max(CASE WHEN slot = 1 THEN type_name END) AS primary_type,
         max(CASE WHEN slot = 2 THEN type_name END) AS secondary_type
  FROM silver_types GROUP BY creature_id
) AS t ON t.creature_id = s.creature_id
LEFT JOIN (
  SELECT creature_id, CAST(sum(base_stat) AS BIGINT) AS bst FROM silver_stats GROUP BY creature_id
) AS b ON b.creature_id = s.creature_id
