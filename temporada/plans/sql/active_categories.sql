-- Category names adopted on some lead of the current season.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company),
act AS (
  SELECT DISTINCT c.name AS category
  FROM own_adoptions o
  JOIN products p ON o.cali_product_id = p.id
  JOIN categories c ON p.categ_id = c.id
  JOIN leads l ON l.id = o.lead_id
  WHERE l.season = (SELECT s FROM cfg)
)
SELECT category FROM act
