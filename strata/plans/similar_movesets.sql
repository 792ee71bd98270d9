WITH known AS (
    SELECT DISTINCT creature_id, move_name FROM creature_moves
), sizes AS (
    SELECT creature_id, count(*) AS n FROM known GROUP BY creature_id
), shared AS (
    SELECT a.creature_id, b.creature_id AS other_id, count(*) AS n_shared
    FROM known AS a JOIN known AS b ON a.move_name = b.move_name AND a.creature_id < b.creature_id
    GROUP BY a.creature_id, b.creature_id
)
SELECT s.creature_id, other_id, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
FROM shared AS s
JOIN sizes AS a ON a.creature_id = s.creature_id
JOIN sizes AS b ON b.creature_id = other_id
WHERE n_shared / (a.n + b.n - n_shared) >= 0.5
