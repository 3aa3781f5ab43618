-- Per window lead of an existing school and active category: own adoption.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company),
act AS (
  SELECT DISTINCT c.name AS category
  FROM own_adoptions o
  JOIN products p ON o.cali_product_id = p.id
  JOIN categories c ON p.categ_id = c.id
  JOIN leads l ON l.id = o.lead_id
  WHERE l.season = (SELECT s FROM cfg)
)
SELECT l.id AS lead_id, act.category, CASE WHEN EXISTS (SELECT 1 FROM own_adoptions o JOIN products p ON o.cali_product_id = p.id JOIN categories c ON p.categ_id = c.id WHERE o.lead_id = l.id AND c.name = act.category) THEN 1 ELSE 0 END AS has_own
FROM leads l
JOIN partners pa ON pa.id = l.partner_id
CROSS JOIN act
WHERE (l.season = (SELECT s FROM cfg) OR l.season = (SELECT s FROM cfg) - 1)
