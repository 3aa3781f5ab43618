-- Row counts of the eleven loaded tables.
SELECT 'company' AS table_name, count(*) AS row_count FROM company
UNION ALL SELECT 'stages' AS table_name, count(*) AS row_count FROM stages
UNION ALL SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'geo' AS table_name, count(*) AS row_count FROM geo
UNION ALL SELECT 'partners' AS table_name, count(*) AS row_count FROM partners
UNION ALL SELECT 'leads' AS table_name, count(*) AS row_count FROM leads
UNION ALL SELECT 'own_adoptions' AS table_name, count(*) AS row_count FROM own_adoptions
UNION ALL SELECT 'competitor_adoptions' AS table_name, count(*) AS row_count FROM competitor_adoptions
UNION ALL SELECT 'enrollment' AS table_name, count(*) AS row_count FROM enrollment
