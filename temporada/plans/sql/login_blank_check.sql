-- Per account: login NULL, exactly empty, usable for a seller name.
SELECT id AS user_id, login IS NULL AS is_null, COALESCE(login = '', false) AS is_empty,
  COALESCE(login <> '' AND position('.' IN login) > 0 AND position('@' IN login) > 0, false) AS usable
FROM users
