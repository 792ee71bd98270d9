SELECT creature_id, move_name, learn_method, level_learned_at, max(fetched_at) AS fetched_at
FROM creature_moves
GROUP BY creature_id, move_name, learn_method, level_learned_at
