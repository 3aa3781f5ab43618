-- Categories named exactly one of three names.
SELECT id, name FROM categories WHERE name IN ('Matemática', 'Inglés', 'Ciencias Naturales')
