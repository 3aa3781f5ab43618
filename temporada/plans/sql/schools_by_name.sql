-- All schools by name (order checked separately).
SELECT id AS partner_id, display_name AS name FROM partners ORDER BY name NULLS LAST
