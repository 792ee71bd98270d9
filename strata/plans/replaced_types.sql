SELECT s.creature_id, s.type_name, s.slot, s.fetched_at AS last_seen_at
FROM silver_types AS s
WHERE NOT EXISTS (
  SELECT 1 FROM types_latest_snapshot AS t
  WHERE t.creature_id = s.creature_id AND t.type_name = s.type_name)
