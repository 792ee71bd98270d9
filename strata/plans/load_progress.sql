WITH states AS (
  SELECT request_url,
         bool_or(coalesce(status_code = 200
                          AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT',
                          false)) AS usable
  FROM api_responses GROUP BY request_url
), work AS (
  SELECT 'details' AS load, url FROM pending_details
  UNION ALL SELECT 'species', species_url FROM pending_species
  UNION ALL SELECT 'chains', url FROM pending_chains
  UNION ALL SELECT 'relations', url FROM pending_relation_types
), universe AS (
  SELECT 'details' AS load, count(*) AS keys FROM _newest_roster
  UNION ALL SELECT 'species', count(DISTINCT id) FROM creature_roster WHERE id IS NOT NULL
  UNION ALL SELECT 'chains', count(DISTINCT evolution_chain_url) FROM creature_species
  UNION ALL SELECT 'relations', count(*) FROM _type_listing
), pending AS (
  SELECT w.load, count(*) AS pending,
         count(*) FILTER (WHERE s.usable) AS pending_ready,
         count(*) FILTER (WHERE NOT s.usable) AS pending_failed,
         count(*) FILTER (WHERE s.usable IS NULL) AS pending_unfetched
  FROM work AS w LEFT JOIN states AS s ON s.request_url = w.url
  GROUP BY w.load
)
SELECT u.load, u.keys, u.keys - coalesce(p.pending, 0) AS loaded, coalesce(p.pending, 0) AS pending,
       coalesce(p.pending_ready, 0) AS pending_ready, coalesce(p.pending_failed, 0) AS pending_failed,
       coalesce(p.pending_unfetched, 0) AS pending_unfetched
FROM universe AS u LEFT JOIN pending AS p ON p.load = u.load
