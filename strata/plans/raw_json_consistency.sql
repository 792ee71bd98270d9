SELECT * FROM (
SELECT creature_id, fetched_at, 'id' AS field, creature_id AS table_value,
       TRY_CAST(json_extract_string(raw_json, '$.id') AS BIGINT) AS document_value
FROM _stored_documents WHERE is_object
UNION ALL
SELECT creature_id, fetched_at, 'height' AS field, height AS table_value,
       TRY_CAST(json_extract_string(raw_json, '$.height') AS BIGINT) AS document_value
FROM _stored_documents WHERE is_object
UNION ALL
SELECT creature_id, fetched_at, 'weight' AS field, weight AS table_value,
       TRY_CAST(json_extract_string(raw_json, '$.weight') AS BIGINT) AS document_value
FROM _stored_documents WHERE is_object
UNION ALL
SELECT creature_id, fetched_at, 'base_experience' AS field, base_experience AS table_value,
       TRY_CAST(json_extract_string(raw_json, '$.base_experience') AS BIGINT) AS document_value
FROM _stored_documents WHERE is_object
) AS c
WHERE table_value IS DISTINCT FROM document_value
UNION ALL
SELECT creature_id, fetched_at, 'raw_json', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM _stored_documents WHERE NOT coalesce(is_object, false)
