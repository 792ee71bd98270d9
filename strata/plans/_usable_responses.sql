SELECT *
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM api_responses
  WHERE status_code = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
) AS t
WHERE rn = 1
