SELECT chain_id, count(*) AS n_rows, count(DISTINCT creature_id) AS n_creatures,
       max(stage) AS max_stage
FROM gold_hierarchy
GROUP BY chain_id
