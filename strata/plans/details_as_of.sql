SELECT creature_id, height, weight, base_experience, raw_json, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY creature_id
                               ORDER BY fetched_at DESC, height ASC NULLS LAST,
                                        weight ASC NULLS LAST, base_experience ASC NULLS LAST,
                                        raw_json ASC NULLS LAST) AS rn
  FROM creature_details
  WHERE fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
) AS t
WHERE rn = 1
