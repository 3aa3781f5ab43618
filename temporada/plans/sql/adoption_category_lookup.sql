-- Every own adoption row with its product's category, where found.
SELECT o.lead_id, o.cali_product_id, p.id IS NOT NULL AS product_found, p.categ_id, c.name AS category
FROM own_adoptions o
LEFT JOIN products p ON o.cali_product_id = p.id
LEFT JOIN categories c ON p.categ_id = c.id
