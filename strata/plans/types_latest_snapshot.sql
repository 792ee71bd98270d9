SELECT DISTINCT t.creature_id, t.type_name, t.slot
FROM creature_types AS t
JOIN (SELECT creature_id, max(fetched_at) AS newest FROM creature_types GROUP BY creature_id) AS m
  ON m.creature_id = t.creature_id AND t.fetched_at = m.newest
