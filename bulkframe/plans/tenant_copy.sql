-- lake_market products appended under tenant_copy in sku order, batches of 1000.
SELECT id, 'tenant_copy' AS target_schema, sku, category, name, description, price, currency, status, priority,
       shipping_city, shipping_geo_latitude, shipping_geo_longitude, maker_id, stock, weight_kg, thumbnail,
       available_from, updated_at, 'tenant-copy-1' AS load_id,
       ((row_number() OVER (ORDER BY sku) - 1) // 1000 + 1)::INTEGER AS batch_no
FROM product_store WHERE target_schema = 'lake_market'
