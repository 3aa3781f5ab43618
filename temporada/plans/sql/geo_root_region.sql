-- Topmost ancestor of every place; cyclic chains give NULL.
WITH RECURSIVE walk(id, at_node, depth, path) AS (
  SELECT id, id, 0, [id] FROM geo
  UNION ALL
  SELECT w.id, g.parent_id, w.depth + 1, list_append(w.path, g.parent_id)
  FROM walk w
  JOIN geo g ON g.id = w.at_node
  JOIN geo up ON up.id = g.parent_id
  WHERE NOT list_contains(w.path, g.parent_id)
),
last AS (SELECT id, arg_max(at_node, depth) AS at_node, max(depth) AS depth FROM walk GROUP BY id)
SELECT last.id,
  CASE WHEN up.id IS NULL THEN last.at_node END AS root_id,
  CAST(CASE WHEN up.id IS NULL THEN last.depth END AS INTEGER) AS depth
FROM last
JOIN geo g ON g.id = last.at_node
LEFT JOIN geo up ON up.id = g.parent_id
