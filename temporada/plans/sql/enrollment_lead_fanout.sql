-- Enrollment rows paired with the school's current-season leads.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company),
base AS (
  SELECT e.partner_id, l.id AS lead_id, l.stage_id, g.name AS region_name, e.number_of_students
  FROM enrollment e
  JOIN leads l ON e.partner_id = l.partner_id
  JOIN stages st ON l.stage_id = st.id
  JOIN geo g ON e.region = g.id
  WHERE l.season = (SELECT s FROM cfg)
)
SELECT partner_id, lead_id, stage_id, region_name, number_of_students FROM base
