-- Current and previous season; no row unless exactly one usable settings row.
SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS season,
  CAST(round(crm_user_authorized_season) AS INTEGER) - 1 AS prev_season
FROM company
WHERE crm_user_authorized_season IS NOT NULL AND (SELECT count(*) FROM company) = 1
