SELECT creature_id, json_extract_string(e, '$.stat.name') AS stat_name,
       TRY_CAST(json_extract_string(e, '$.base_stat') AS BIGINT) AS base_stat,
       TRY_CAST(json_extract_string(e, '$.effort') AS BIGINT) AS effort, fetched_at
FROM _stored_documents, unnest(CASE WHEN is_object THEN json_extract(raw_json, '$.stats[*]') END) AS u(e)
