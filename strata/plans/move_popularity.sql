SELECT m.move_name, m.learn_method, count(DISTINCT m.creature_id) AS n_creatures,
       max(a.n) AS n_creatures_any_method
FROM silver_moves AS m
JOIN (
  SELECT move_name, count(DISTINCT creature_id) AS n FROM silver_moves GROUP BY move_name
) AS a ON a.move_name IS NOT DISTINCT FROM m.move_name
GROUP BY m.move_name, m.learn_method
