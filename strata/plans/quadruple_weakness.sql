SELECT g.species_name, e.attacker
FROM gold_effectiveness AS e
JOIN gold_profile AS g ON g.creature_id = e.creature_id
WHERE e.final_damage_multiplier = 4.0
