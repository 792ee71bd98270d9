WITH moments AS (
    SELECT DISTINCT creature_id, fetched_at FROM creature_details
), in_force AS (
    SELECT m.creature_id, m.fetched_at, s.base_stat,
           row_number() OVER (PARTITION BY m.creature_id, m.fetched_at, s.stat_name
                              ORDER BY s.fetched_at DESC, s.base_stat NULLS LAST, s.effort NULLS LAST) AS rn
    FROM moments AS m
    JOIN creature_stats AS s ON s.creature_id = m.creature_id AND s.fetched_at <= m.fetched_at
), totals AS (
    SELECT creature_id, fetched_at, CAST(sum(base_stat) AS BIGINT) AS bst
    FROM in_force WHERE rn = 1 GROUP BY creature_id, fetched_at
)
SELECT d.creature_id, d.height, d.weight, d.base_experience, d.fetched_at, t.bst
FROM creature_details AS d
LEFT JOIN totals AS t ON t.creature_id = d.creature_id AND t.fetched_at = d.fetched_at
