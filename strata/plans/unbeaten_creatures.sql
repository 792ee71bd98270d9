SELECT * FROM gold_stats_pivot AS v
WHERE hp IS NOT NULL AND attack IS NOT NULL AND defense IS NOT NULL
  AND special_attack IS NOT NULL AND special_defense IS NOT NULL AND speed IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM gold_stats_pivot AS o
    WHERE o.hp >= v.hp AND o.attack >= v.attack AND o.defense >= v.defense
      AND o.special_attack >= v.special_attack AND o.special_defense >= v.special_defense AND o.speed >= v.speed
      AND (o.hp > v.hp OR o.attack > v.attack OR o.defense > v.defense
           OR o.special_attack > v.special_attack OR o.special_defense > v.special_defense OR o.speed > v.speed))
