-- Per lead of the two-season window: own or competitor evidence.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company)
SELECT l.id AS lead_id, CASE WHEN EXISTS (SELECT 1 FROM own_adoptions o JOIN products p ON o.cali_product_id = p.id JOIN categories c ON p.categ_id = c.id WHERE o.lead_id = l.id AND c.name IS NOT NULL) OR EXISTS (SELECT 1 FROM competitor_adoptions ca WHERE ca.lead_id = l.id) THEN 1 ELSE 0 END AS has_info
FROM leads l
WHERE (l.season = (SELECT s FROM cfg) OR l.season = (SELECT s FROM cfg) - 1)
