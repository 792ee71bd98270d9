SELECT *, (CASE WHEN json_valid(raw_json) THEN json_type(raw_json) END) = 'OBJECT' AS is_object
FROM creature_details
