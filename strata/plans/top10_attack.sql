SELECT species_name, attack
FROM gold_stats_pivot
ORDER BY attack DESC NULLS LAST, creature_id ASC
LIMIT 10
