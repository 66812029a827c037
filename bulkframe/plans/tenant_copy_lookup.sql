-- The copied tenant's rows whose sku the lake-market route asked for.
WITH copied AS ({tenant_copy})
SELECT * FROM copied
WHERE sku IN (SELECT sku FROM lookup_keys WHERE route = 'lake-market' AND sku IS NOT NULL UNION ALL SELECT 'NO-SUCH-SKU')
