SELECT table_name, "rows", distinct_rows, "rows" - distinct_rows AS repeated_rows
FROM (
SELECT 'creature_roster' AS table_name, (SELECT count(*) FROM creature_roster) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_roster) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_details' AS table_name, (SELECT count(*) FROM creature_details) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_details) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_types' AS table_name, (SELECT count(*) FROM creature_types) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_types) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_stats' AS table_name, (SELECT count(*) FROM creature_stats) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_stats) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_abilities' AS table_name, (SELECT count(*) FROM creature_abilities) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_abilities) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_moves' AS table_name, (SELECT count(*) FROM creature_moves) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_moves) AS d) AS distinct_rows
UNION ALL
SELECT 'creature_species' AS table_name, (SELECT count(*) FROM creature_species) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_species) AS d) AS distinct_rows
UNION ALL
SELECT 'evolution_edges' AS table_name, (SELECT count(*) FROM evolution_edges) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM evolution_edges) AS d) AS distinct_rows
UNION ALL
SELECT 'type_relations' AS table_name, (SELECT count(*) FROM type_relations) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM type_relations) AS d) AS distinct_rows
) AS counts
