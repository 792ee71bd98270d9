SELECT chain_id, string_agg(species_name, ' -> ' ORDER BY stage, creature_id) AS evolution_chain
FROM gold_hierarchy
GROUP BY chain_id
