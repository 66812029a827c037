-- north_shop rows whose id matches an upper-cased id key of the schema's skus ending in 3.
SELECT * FROM product_store
WHERE target_schema = 'north_shop'
  AND id IN (SELECT lower(upper(id)) FROM product_store WHERE target_schema = 'north_shop' AND suffix(sku, '3')
             UNION ALL SELECT 'ffffffff-ffff-4fff-bfff-ffffffffffff')
