SELECT DISTINCT r.id,
       'https://catalog.example/api/v2/creature-species/' || CAST(r.id AS VARCHAR) || '/' AS species_url
FROM creature_roster AS r
WHERE r.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM creature_species AS s WHERE s.creature_id = r.id)
