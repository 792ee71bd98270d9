SELECT creature_id, species_name, evolution_chain_url, color, shape, habitat, generation, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY creature_id ORDER BY fetched_at DESC NULLS LAST, species_name ASC NULLS LAST, evolution_chain_url ASC NULLS LAST, color ASC NULLS LAST, shape ASC NULLS LAST, habitat ASC NULLS LAST, generation ASC NULLS LAST) AS rn
  FROM creature_species
) AS t
WHERE rn = 1
