SELECT species_name, generation, bst, rn
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY generation
                                    ORDER BY bst DESC NULLS LAST, creature_id ASC) AS INTEGER) AS rn
  FROM gold_profile
) AS ranked
WHERE rn <= 5
