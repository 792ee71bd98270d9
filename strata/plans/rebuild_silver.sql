SELECT 'details' AS table_name, count(*) AS row_count FROM silver_details
UNION ALL
SELECT 'types' AS table_name, count(*) AS row_count FROM silver_types
UNION ALL
SELECT 'stats' AS table_name, count(*) AS row_count FROM silver_stats
UNION ALL
SELECT 'abilities' AS table_name, count(*) AS row_count FROM silver_abilities
UNION ALL
SELECT 'moves' AS table_name, count(*) AS row_count FROM silver_moves
UNION ALL
SELECT 'species' AS table_name, count(*) AS row_count FROM silver_species
UNION ALL
SELECT 'chains' AS table_name, count(*) AS row_count FROM silver_chains
UNION ALL
SELECT 'relations' AS table_name, count(*) AS row_count FROM silver_relations
