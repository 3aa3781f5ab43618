-- Per product and season: adoption rows, leads, schools and quantity.
SELECT o.cali_product_id, l.season, count(*) AS row_count, count(DISTINCT l.id) AS leads,
  count(DISTINCT l.partner_id) AS schools, CAST(SUM(o.quantity) AS BIGINT) AS quantity
FROM own_adoptions o
JOIN leads l ON l.id = o.lead_id
WHERE l.season IS NOT NULL
GROUP BY o.cali_product_id, l.season
