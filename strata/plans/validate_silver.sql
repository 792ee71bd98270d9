SELECT 'species_without_details' AS check_name, count(*) AS n_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_details AS d WHERE d.creature_id = s.creature_id)) AS n_failed
FROM silver_species AS s
UNION ALL
SELECT 'details_without_species', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_species AS s WHERE s.creature_id = d.creature_id))
FROM silver_details AS d
UNION ALL
SELECT 'edge_unresolved', count(*), count(*) FILTER (WHERE from_creature IS NULL OR to_creature IS NULL)
FROM silver_chains
UNION ALL
SELECT 'stat_unlisted', count(*),
       count(*) FILTER (WHERE stat_name IS NULL OR stat_name NOT IN
                        ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed'))
FROM silver_stats
UNION ALL
SELECT 'stat_incomplete', count(*), count(*) FILTER (WHERE present < 6)
FROM (
  SELECT creature_id, count(DISTINCT stat_name) FILTER (
           WHERE base_stat IS NOT NULL AND stat_name IN
                 ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')) AS present
  FROM silver_stats GROUP BY creature_id
) AS per_creature
UNION ALL
SELECT 'slot_conflict', count(*), count(*) FILTER (WHERE names > 1)
FROM (
  SELECT creature_id, slot, count(DISTINCT type_name) AS names
  FROM silver_types WHERE slot IS NOT NULL GROUP BY creature_id, slot
) AS per_slot
UNION ALL
SELECT 'type_unloaded', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_relations AS r WHERE r.source = t.type_name))
FROM (SELECT DISTINCT type_name FROM silver_types) AS t
UNION ALL
SELECT 'multiplier_unknown', count(*),
       count(*) FILTER (WHERE damage_multiplier IS NULL OR damage_multiplier NOT IN (0, 0.5, 1, 2))
FROM silver_relations
