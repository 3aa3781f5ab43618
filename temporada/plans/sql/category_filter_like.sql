-- Categories whose name matches a case-sensitive pattern.
SELECT id, name FROM categories WHERE name LIKE 'Mat%'
