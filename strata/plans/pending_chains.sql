SELECT DISTINCT evolution_chain_url AS url
FROM creature_species
WHERE evolution_chain_url IS NOT NULL
  AND evolution_chain_url NOT IN (
    SELECT 'https://catalog.example/api/v2/evolution-chain/' || CAST(chain_id AS VARCHAR) || '/'
    FROM evolution_edges WHERE chain_id IS NOT NULL)
