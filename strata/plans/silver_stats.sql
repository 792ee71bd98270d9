SELECT creature_id, stat_name, base_stat, effort, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY creature_id, stat_name ORDER BY fetched_at DESC NULLS LAST, base_stat ASC NULLS LAST, effort ASC NULLS LAST) AS rn
  FROM creature_stats
) AS t
WHERE rn = 1
