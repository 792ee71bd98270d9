SELECT TRY_CAST(json_extract_string(d.body, '$.id') AS BIGINT) AS creature_id,
       TRY_CAST(json_extract_string(d.body, '$.height') AS BIGINT) AS height,
       TRY_CAST(json_extract_string(d.body, '$.weight') AS BIGINT) AS weight,
       TRY_CAST(json_extract_string(d.body, '$.base_experience') AS BIGINT) AS base_experience,
       d.body AS raw_json, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS fetched_at
FROM pending_details AS p
JOIN _usable_responses AS d ON d.request_url = p.url
