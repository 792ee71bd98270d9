SELECT * FROM (
  SELECT r.id, r.url,
         EXISTS (SELECT 1 FROM creature_details AS x WHERE x.creature_id = r.id) AS in_details,
         EXISTS (SELECT 1 FROM creature_types AS x WHERE x.creature_id = r.id) AS in_types,
         EXISTS (SELECT 1 FROM creature_stats AS x WHERE x.creature_id = r.id) AS in_stats,
         EXISTS (SELECT 1 FROM creature_abilities AS x WHERE x.creature_id = r.id) AS in_abilities,
         EXISTS (SELECT 1 FROM creature_moves AS x WHERE x.creature_id = r.id) AS in_moves
  FROM _newest_roster AS r
) AS flags
WHERE NOT (in_details AND in_types AND in_stats AND in_abilities AND in_moves)
