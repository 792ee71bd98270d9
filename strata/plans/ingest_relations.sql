WITH work AS (
  SELECT DISTINCT name, url FROM pending_relation_types
), docs AS (
  SELECT w.name AS source, d.body FROM work AS w JOIN _usable_responses AS d ON d.request_url = w.url
), edges AS (
  SELECT source, json_extract_string(e, '$.name') AS target, CAST(2.0 AS DOUBLE) AS damage_multiplier
  FROM docs, unnest(json_extract(body, '$.damage_relations.double_damage_to[*]')) AS u(e)
  UNION ALL
  SELECT source, json_extract_string(e, '$.name'), CAST(0.5 AS DOUBLE)
  FROM docs, unnest(json_extract(body, '$.damage_relations.half_damage_to[*]')) AS u(e)
  UNION ALL
  SELECT source, json_extract_string(e, '$.name'), CAST(0.0 AS DOUBLE)
  FROM docs, unnest(json_extract(body, '$.damage_relations.no_damage_to[*]')) AS u(e)
)
SELECT source, target, damage_multiplier, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS fetched_at FROM edges
UNION ALL
SELECT source, 'none', CAST(1.0 AS DOUBLE), TIMESTAMPTZ '2026-01-01 00:00:00+00'
FROM docs WHERE NOT EXISTS (SELECT 1 FROM edges WHERE edges.source = docs.source)
