SELECT resource, status_code,
       date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n
FROM api_responses
GROUP BY ALL
