SELECT species_name, primary_type, bst, ranking
FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY primary_type ORDER BY bst DESC NULLS LAST)
                 AS INTEGER) AS ranking
  FROM gold_profile
) AS ranked
WHERE ranking <= 3
