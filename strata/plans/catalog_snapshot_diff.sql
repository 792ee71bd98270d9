WITH stamps AS (
  SELECT DISTINCT fetched_at FROM creature_roster ORDER BY fetched_at DESC LIMIT 2
), older AS (
  SELECT id, min(name) AS old_name FROM creature_roster
  WHERE id IS NOT NULL AND fetched_at = (SELECT min(fetched_at) FROM stamps)
  GROUP BY id
), newer AS (
  SELECT id, min(name) AS new_name FROM creature_roster
  WHERE id IS NOT NULL AND fetched_at = (SELECT max(fetched_at) FROM stamps)
  GROUP BY id
)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'renamed' END
         AS change,
       o.old_name, n.new_name
FROM older AS o
FULL OUTER JOIN newer AS n ON n.id = o.id
WHERE (SELECT count(*) FROM stamps) = 2
  AND (o.id IS NULL OR n.id IS NULL OR o.old_name <> n.new_name)
