SELECT response_id, request_url, resource, status_code, fetched_at,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'status' ELSE 'unparsable' END AS reason
FROM api_responses
WHERE status_code IS DISTINCT FROM 200 OR NOT coalesce(json_valid(body), false)
