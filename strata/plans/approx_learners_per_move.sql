SELECT move_name, CAST(count(DISTINCT creature_id) AS DOUBLE) AS approx_creatures
FROM creature_moves
GROUP BY move_name
