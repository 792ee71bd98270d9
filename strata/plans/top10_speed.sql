SELECT species_name, speed
FROM gold_stats_pivot
ORDER BY speed DESC NULLS LAST, creature_id ASC
LIMIT 10
