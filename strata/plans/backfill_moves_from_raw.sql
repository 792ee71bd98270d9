SELECT creature_id, json_extract_string(m, '$.move.name') AS move_name,
       json_extract_string(v, '$.move_learn_method.name') AS learn_method,
       TRY_CAST(json_extract_string(v, '$.level_learned_at') AS BIGINT) AS level_learned_at, fetched_at
FROM _stored_documents, unnest(CASE WHEN is_object THEN json_extract(raw_json, '$.moves[*]') END) AS u(m),
     unnest(json_extract(m, '$.version_group_details[*]')) AS w(v)
