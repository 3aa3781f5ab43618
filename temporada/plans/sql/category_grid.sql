-- School-seasons of the window times active categories.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company),
act AS (
  SELECT DISTINCT c.name AS category
  FROM own_adoptions o
  JOIN products p ON o.cali_product_id = p.id
  JOIN categories c ON p.categ_id = c.id
  JOIN leads l ON l.id = o.lead_id
  WHERE l.season = (SELECT s FROM cfg)
),
ss AS (SELECT DISTINCT pa.id AS partner_id, l.season FROM partners pa JOIN leads l ON l.partner_id = pa.id WHERE (l.season = (SELECT s FROM cfg) OR l.season = (SELECT s FROM cfg) - 1))
SELECT ss.partner_id, ss.season, act.category FROM ss CROSS JOIN act
