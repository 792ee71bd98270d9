SELECT ids.id AS creature_id,
       json_extract_string(d.body, '$.name') AS species_name,
       json_extract_string(d.body, '$.evolution_chain.url') AS evolution_chain_url,
       json_extract_string(d.body, '$.color.name') AS color,
       json_extract_string(d.body, '$.shape.name') AS shape,
       coalesce(json_extract_string(d.body, '$.habitat.name'), '') AS habitat,
       json_extract_string(d.body, '$.generation.name') AS generation,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS fetched_at
FROM (SELECT id FROM pending_species) AS ids
JOIN _usable_responses AS d
  ON d.request_url = 'https://catalog.example/api/v2/creature-species/' || CAST(ids.id AS VARCHAR) || '/'
