SELECT json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.url') AS url
FROM (
  SELECT body FROM api_responses
  WHERE resource = 'type-list' AND status_code = 200 AND coalesce(json_valid(body), false)
  ORDER BY fetched_at DESC, response_id DESC
  LIMIT 1
) AS newest, unnest(json_extract(body, '$.results[*]')) AS u(e)
