SELECT ability_name, count(DISTINCT creature_id) AS n_creatures,
       count(DISTINCT CASE WHEN is_hidden THEN creature_id END) AS n_hidden
FROM silver_abilities
GROUP BY ability_name
