-- north_shop rows whose sku is in the literal list plus the five lowest skus of the schema.
WITH low AS (SELECT sku FROM product_store WHERE target_schema = 'north_shop' AND sku IS NOT NULL ORDER BY sku LIMIT 5)
SELECT * FROM product_store
WHERE target_schema = 'north_shop'
  AND (sku IN ('TMP-000000000', 'tmp-000000000', ' TMP-000000000', 'NO-SUCH-SKU') OR sku IN (SELECT sku FROM low))
