-- Columns in which a stored product differs from its newest feed record.
WITH n AS ({newest_rows}),
d AS (
  SELECT n.route, p.id, p.sku, n.feed_seq, unnest([
    CASE WHEN p.category IS DISTINCT FROM n.category THEN 'category' END,
    CASE WHEN p.name IS DISTINCT FROM n.name THEN 'name' END,
    CASE WHEN p.description IS DISTINCT FROM n.description THEN 'description' END,
    CASE WHEN p.price IS DISTINCT FROM n.price THEN 'price' END,
    CASE WHEN p.currency IS DISTINCT FROM n.currency THEN 'currency' END,
    CASE WHEN p.status IS DISTINCT FROM n.status THEN 'status' END,
    CASE WHEN p.priority IS DISTINCT FROM n.priority THEN 'priority' END,
    CASE WHEN p.shipping_city IS DISTINCT FROM n.shipping_city THEN 'shipping_city' END,
    CASE WHEN p.shipping_geo_latitude IS DISTINCT FROM n.shipping_geo_latitude THEN 'shipping_geo_latitude' END,
    CASE WHEN p.shipping_geo_longitude IS DISTINCT FROM n.shipping_geo_longitude THEN 'shipping_geo_longitude' END,
    CASE WHEN p.maker_id IS DISTINCT FROM n.maker_id THEN 'maker_id' END,
    CASE WHEN p.stock IS DISTINCT FROM n.stock THEN 'stock' END,
    CASE WHEN p.weight_kg IS DISTINCT FROM n.weight_kg THEN 'weight_kg' END,
    CASE WHEN p.thumbnail IS DISTINCT FROM n.thumbnail THEN 'thumbnail' END,
    CASE WHEN p.available_from IS DISTINCT FROM n.available_from THEN 'available_from' END]) AS "column"
  FROM n JOIN product_store p ON p.target_schema = n.target_schema AND p.sku = n.sku)
SELECT * FROM d WHERE "column" IS NOT NULL
