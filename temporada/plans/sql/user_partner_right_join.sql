-- Every account with its schools; accounts without schools once.
SELECT u.id AS user_id, u.login, pa.id AS partner_id
FROM partners pa RIGHT JOIN users u ON pa.user_id = u.id
