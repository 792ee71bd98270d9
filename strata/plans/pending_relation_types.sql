SELECT l.name, l.url
FROM _type_listing AS l
WHERE NOT EXISTS (SELECT 1 FROM type_relations AS t WHERE t.source = l.name)
