-- Per account: assigned schools and their leads this season and last.
WITH cfg AS (SELECT CAST(round(crm_user_authorized_season) AS INTEGER) AS s FROM company),
sch AS (
  SELECT pa.user_id, pa.id AS partner_id,
    (SELECT count(*) FROM leads l WHERE l.partner_id = pa.id AND l.season = (SELECT s FROM cfg)) AS lc,
    (SELECT count(*) FROM leads l WHERE l.partner_id = pa.id AND l.season = (SELECT s FROM cfg) - 1) AS lp
  FROM partners pa
)
SELECT u.id AS user_id, CASE
      WHEN u.login IS NULL OR u.login = '' OR position('.' IN u.login) = 0
        OR position('@' IN u.login) = 0 OR position('@' IN u.login) < position('.' IN u.login)
      THEN '(no asignado)'
      ELSE substring(u.login, 1, position('.' IN u.login) - 1) || ' '
        || substring(u.login, position('.' IN u.login) + 1, position('@' IN u.login) - position('.' IN u.login) - 1)
    END AS name_saler,
  CAST(count(sch.partner_id) AS BIGINT) AS schools,
  CAST(COALESCE(SUM(sch.lc), 0) AS BIGINT) AS leads_current,
  CAST(COALESCE(SUM(sch.lp), 0) AS BIGINT) AS leads_prev
FROM users u LEFT JOIN sch ON sch.user_id = u.id
GROUP BY u.id, u.login
