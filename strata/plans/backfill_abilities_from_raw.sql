SELECT creature_id, json_extract_string(e, '$.ability.name') AS ability_name,
       TRY_CAST(json_extract_string(e, '$.is_hidden') AS BOOLEAN) AS is_hidden,
       TRY_CAST(json_extract_string(e, '$.slot') AS BIGINT) AS slot, fetched_at
FROM _stored_documents, unnest(CASE WHEN is_object THEN json_extract(raw_json, '$.abilities[*]') END) AS u(e)
