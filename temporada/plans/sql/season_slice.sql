-- Leads of the current season, all columns. Timestamps are given as UTC wall-clock time.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company)
SELECT id, partner_id, season, stage_id, user_id, name,
  create_date AT TIME ZONE 'UTC' AS create_date
FROM leads l
WHERE l.season = (SELECT s FROM cfg)
