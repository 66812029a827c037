-- Stored columns in COPY field order.
SELECT target_schema, id, sku, category, name, price, status, priority, shipping_city, maker_id, stock, weight_kg,
       thumbnail, available_from, updated_at
FROM product_store
