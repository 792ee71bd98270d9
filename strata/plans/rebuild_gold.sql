SELECT 'effectiveness' AS table_name, count(*) AS row_count FROM gold_effectiveness
UNION ALL SELECT 'profile', count(*) FROM gold_profile
UNION ALL SELECT 'hierarchy', count(*) FROM gold_hierarchy
UNION ALL SELECT 'stats_pivot', count(*) FROM gold_stats_pivot
