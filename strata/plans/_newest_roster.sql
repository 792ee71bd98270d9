SELECT id, name, url, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY fetched_at DESC, url ASC NULLS LAST, name ASC NULLS LAST) AS rn
  FROM creature_roster
  WHERE id IS NOT NULL
) AS t
WHERE rn = 1
