SELECT r.id, r.url, r.fetched_at AS last_listed, d.last_fetched
FROM _newest_roster AS r
JOIN (SELECT creature_id, max(fetched_at) AS last_fetched FROM creature_details GROUP BY creature_id) AS d
  ON d.creature_id = r.id
WHERE d.last_fetched < r.fetched_at
