SELECT creature_id, json_extract_string(e, '$.type.name') AS type_name,
       TRY_CAST(json_extract_string(e, '$.slot') AS BIGINT) AS slot, fetched_at
FROM _stored_documents, unnest(CASE WHEN is_object THEN json_extract(raw_json, '$.types[*]') END) AS u(e)
