WITH per_creature AS (
  SELECT creature_id, CAST(sum(base_stat) AS BIGINT) AS bst,
         max(base_stat) FILTER (stat_name = 'hp') AS hp,
         max(base_stat) FILTER (stat_name = 'attack') AS attack,
         max(base_stat) FILTER (stat_name = 'defense') AS defense,
         max(base_stat) FILTER (stat_name = 'special-attack') AS special_attack,
         max(base_stat) FILTER (stat_name = 'special-defense') AS special_defense,
         max(base_stat) FILTER (stat_name = 'speed') AS speed
  FROM silver_stats
  GROUP BY creature_id
)
SELECT creature_id,
       (SELECT max(s.species_name) FROM silver_species AS s WHERE s.creature_id = c.creature_id) AS species_name,
       hp, attack, defense, special_attack, special_defense, speed, bst
FROM per_creature AS c
