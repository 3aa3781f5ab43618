-- Per category name and season: schools, leads and adoption rows.
SELECT c.name AS category, l.season,
  count(DISTINCT l.partner_id) AS schools, count(DISTINCT l.id) AS leads, count(*) AS row_count
FROM own_adoptions o
JOIN products p ON o.cali_product_id = p.id
JOIN categories c ON p.categ_id = c.id
JOIN leads l ON l.id = o.lead_id
JOIN partners pa ON pa.id = l.partner_id
WHERE c.name IS NOT NULL AND l.season IS NOT NULL
GROUP BY c.name, l.season
