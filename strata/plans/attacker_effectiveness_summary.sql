SELECT attacker, final_damage_multiplier, count(*) AS n_creatures
FROM gold_effectiveness
GROUP BY attacker, final_damage_multiplier
