SELECT response_id,
       TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS creature_id,
       TRY_CAST(json_extract_string(body, '$.height') AS BIGINT) AS height,
       TRY_CAST(json_extract_string(body, '$.weight') AS BIGINT) AS weight,
       TRY_CAST(json_extract_string(body, '$.base_experience') AS BIGINT) AS base_experience,
       body AS raw_json, fetched_at
FROM api_responses
WHERE resource = 'creature' AND status_code = 200
  AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
