-- Own adoption rows whose category name is in the filtered set of names with a product.
SELECT o.lead_id, o.cali_product_id
FROM own_adoptions o
JOIN products p ON o.cali_product_id = p.id
JOIN categories c ON p.categ_id = c.id
WHERE c.name IN (
  SELECT pc.name FROM categories pc JOIN products pt ON pt.categ_id = pc.id
  WHERE pc.name IN ('Matemática', 'Historia')
)
