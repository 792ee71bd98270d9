SELECT species_name, bst
FROM gold_profile
ORDER BY bst DESC NULLS LAST, creature_id ASC
LIMIT 10
