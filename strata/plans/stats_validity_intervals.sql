WITH per_stamp AS (
  SELECT creature_id, stat_name, fetched_at, base_stat, effort
  FROM (
    SELECT *, row_number() OVER (PARTITION BY creature_id, stat_name, fetched_at
                                 ORDER BY base_stat ASC NULLS LAST, effort ASC NULLS LAST) AS rn
    FROM creature_stats
  ) AS t
  WHERE rn = 1
), marked AS (
  SELECT *,
         CASE WHEN lag(fetched_at) OVER w IS NULL THEN 1
              WHEN base_stat IS NOT DISTINCT FROM lag(base_stat) OVER w
               AND effort IS NOT DISTINCT FROM lag(effort) OVER w THEN 0
              ELSE 1 END AS is_start
  FROM per_stamp
  WINDOW w AS (PARTITION BY creature_id, stat_name ORDER BY fetched_at)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY creature_id, stat_name ORDER BY fetched_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
), merged AS (
  SELECT creature_id, stat_name, run, min(fetched_at) AS valid_from,
         first(base_stat) AS base_stat, first(effort) AS effort
  FROM runs GROUP BY creature_id, stat_name, run
)
SELECT creature_id, stat_name, base_stat, effort, valid_from,
       lead(valid_from) OVER (PARTITION BY creature_id, stat_name ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY creature_id, stat_name ORDER BY valid_from) IS NULL
         AS is_current
FROM merged
