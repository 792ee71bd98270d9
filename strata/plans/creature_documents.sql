SELECT p.creature_id, p.species_name, p.generation, p.bst,
       coalesce((SELECT list(type_name ORDER BY slot NULLS LAST, type_name)
                 FROM silver_types AS t WHERE t.creature_id = p.creature_id), []) AS types,
       coalesce((SELECT list({'stat_name': stat_name, 'base_stat': base_stat} ORDER BY stat_name)
                 FROM silver_stats AS s WHERE s.creature_id = p.creature_id), []) AS stats,
       coalesce((SELECT list({'ability_name': ability_name, 'is_hidden': is_hidden} ORDER BY slot NULLS LAST, ability_name)
                 FROM silver_abilities AS a WHERE a.creature_id = p.creature_id), []) AS abilities,
       coalesce((SELECT list({'move_name': move_name, 'learn_method': learn_method, 'level_learned_at': level_learned_at}
                             ORDER BY move_name, learn_method, level_learned_at NULLS LAST)
                 FROM silver_moves AS m WHERE m.creature_id = p.creature_id), []) AS moves,
       coalesce((SELECT list(attacker ORDER BY attacker) FROM gold_effectiveness AS e
                 WHERE e.creature_id = p.creature_id AND final_damage_multiplier > 1), []) AS weak_to,
       coalesce((SELECT list(DISTINCT from_creature ORDER BY from_creature) FROM silver_chains AS c
                 WHERE c.to_creature = p.creature_id AND from_creature IS NOT NULL), []) AS evolves_from,
       coalesce((SELECT list(DISTINCT to_creature ORDER BY to_creature) FROM silver_chains AS c
                 WHERE c.from_creature = p.creature_id AND to_creature IS NOT NULL), []) AS evolves_to
FROM gold_profile AS p
