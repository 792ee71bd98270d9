SELECT g.generation,
       avg(p.hp) AS avg_hp, avg(p.attack) AS avg_attack, avg(p.defense) AS avg_defense,
       avg(p.special_attack) AS avg_special_attack, avg(p.special_defense) AS avg_special_defense,
       avg(p.speed) AS avg_speed, avg(p.bst) AS avg_bst
FROM gold_stats_pivot AS p
JOIN gold_profile AS g ON g.creature_id = p.creature_id
GROUP BY g.generation
