-- Leads per school and season of the window.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company)
SELECT pa.display_name AS name, g3.name AS region, pa.id AS partner_id,
  pa.administrative_dependency AS adm_dep, l.season, count(*) AS leads
FROM partners pa
JOIN leads l ON l.partner_id = pa.id
LEFT JOIN geo g1 ON pa.state_id = g1.id
  LEFT JOIN geo g2 ON g1.parent_id = g2.id
  LEFT JOIN geo g3 ON g2.parent_id = g3.id
WHERE (l.season = (SELECT s FROM cfg) OR l.season = (SELECT s FROM cfg) - 1)
GROUP BY ALL
