SELECT species_name, defense
FROM gold_stats_pivot
ORDER BY defense DESC NULLS LAST, creature_id ASC
LIMIT 10
