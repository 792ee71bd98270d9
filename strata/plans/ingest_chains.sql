WITH RECURSIVE docs AS (
  SELECT d.body FROM (SELECT url FROM pending_chains) AS w
  JOIN _usable_responses AS d ON d.request_url = w.url
), walk(chain_id, node) AS (
  SELECT TRY_CAST(json_extract_string(body, '$.id') AS BIGINT), json_extract(body, '$.chain')
  FROM docs
  UNION ALL
  SELECT w.chain_id, c FROM walk AS w, unnest(json_extract(w.node, '$.evolves_to[*]')) AS u(c)
), links AS (
  SELECT w.chain_id, json_extract_string(w.node, '$.species.name') AS parent_name,
         json_extract_string(c, '$.species.name') AS child_name,
         TRY_CAST(json_extract_string(c, '$.evolution_details[0].min_level') AS BIGINT) AS min_level,
         json_extract_string(c, '$.evolution_details[0].trigger.name') AS trigger
  FROM walk AS w, unnest(json_extract(w.node, '$.evolves_to[*]')) AS u(c)
), names AS (
  SELECT species_name, creature_id FROM (
    SELECT *, row_number() OVER (PARTITION BY species_name
                                 ORDER BY fetched_at DESC, creature_id ASC NULLS LAST) AS rn
    FROM creature_species WHERE species_name IS NOT NULL
  ) AS t WHERE rn = 1
)
SELECT l.chain_id, p.creature_id AS from_creature, c.creature_id AS to_creature,
       l.min_level, l.trigger, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS fetched_at
FROM links AS l
LEFT JOIN names AS p ON p.species_name = l.parent_name
LEFT JOIN names AS c ON c.species_name = l.child_name
