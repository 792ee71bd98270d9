SELECT CASE WHEN regexp_full_match(string_split(url, '/')[-2], '-?[0-9]+')
            THEN TRY_CAST(string_split(url, '/')[-2] AS BIGINT) END AS id,
       name, url, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS fetched_at
FROM (
  SELECT json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.url') AS url
  FROM (
    SELECT body FROM (
      SELECT *, row_number() OVER (PARTITION BY request_url
                                   ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM api_responses
      WHERE resource = 'creature-list' AND status_code = 200 AND coalesce(json_valid(body), false)
    ) AS t WHERE rn = 1
  ) AS pages, unnest(json_extract(body, '$.results[*]')) AS u(e)
) AS entries
