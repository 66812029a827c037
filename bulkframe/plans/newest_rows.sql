-- The newest feed record of each sku of every enabled route, as flat store columns.
SELECT f.route, r.target_schema, f.feed_seq, lower(record.id) AS id, record.sku AS sku, record.category AS category,
       record.name AS name, record.description AS description, record.price.amount AS price,
       record.price.currency AS currency, record.status AS status, record.priority AS priority_name,
       CASE record.priority WHEN 'HIGH' THEN 9 WHEN 'MEDIUM' THEN 5 WHEN 'LOW' THEN 1 END AS priority,
       record.shipping.city AS shipping_city, record.shipping.point.latitude AS shipping_geo_latitude,
       record.shipping.point.longitude AS shipping_geo_longitude, record.maker.id AS maker_id, record.stock AS stock,
       record.weight_kg AS weight_kg, record.thumbnail AS thumbnail, record.available_from AS available_from
FROM product_feed f JOIN tenant_routes r ON f.route = r.route AND r.enabled
WHERE record.sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.route, record.sku ORDER BY f.feed_seq DESC) = 1
