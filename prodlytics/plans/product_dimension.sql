-- Products with brand, language and category names and a platform from the product number.
WITH pdim AS (
  SELECT p.product_id, p.name, b.name AS brand_name, l.name AS language_name,
         CASE left(p.product_num, 1) WHEN '1' THEN 'win' WHEN '2' THEN 'mac' WHEN '3' THEN 'mobile'
              WHEN '5' THEN 'other' ELSE 'retired' END AS platform, c.name AS category_name
  FROM products p
  JOIN code_lookup b ON b.kind = 'brand' AND b.code = p.brand_id
  JOIN code_lookup l ON l.kind = 'language' AND l.code = p.language_id
  JOIN code_lookup c ON c.kind = 'category' AND c.code = p.category_id)
SELECT * FROM pdim
