-- What becomes of each lake_market product when that schema is merged into north_shop.
WITH t AS (SELECT id, sku FROM product_store WHERE target_schema = 'north_shop')
SELECT id, sku, CASE
  WHEN EXISTS (SELECT 1 FROM t WHERE t.id = s.id AND t.sku = s.sku) THEN 'present'
  WHEN EXISTS (SELECT 1 FROM t WHERE t.id = s.id) THEN 'id_taken'
  WHEN EXISTS (SELECT 1 FROM t WHERE t.sku = s.sku) THEN 'sku_taken'
  ELSE 'appended' END AS outcome
FROM product_store s WHERE target_schema = 'lake_market'
