-- Categories passing an IN list and a LIKE pattern together.
SELECT id, name FROM categories
WHERE name IN ('Matemática', 'Matemática 100%', 'Lenguaje', 'Lenguaje_Comunicación')
  AND name LIKE 'Lenguaje_%'
