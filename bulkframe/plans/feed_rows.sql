-- Flat typed rows of one route's feed with positions and batches (route north-shop, batch 1000).
WITH pos AS (
  SELECT f.route, r.target_schema, f.feed_seq, f.record,
         row_number() OVER (PARTITION BY f.route ORDER BY f.feed_seq) AS position
  FROM product_feed f JOIN tenant_routes r ON f.route = r.route AND r.enabled
  WHERE f.route = 'north-shop')
SELECT feed_seq::BIGINT AS feed_seq, position::BIGINT AS position, ((position - 1) // 1000 + 1)::BIGINT AS batch_no,
       lower(record.id) AS id, target_schema, record.sku AS sku, record.category AS category, record.name AS name,
       record.description AS description, record.price.amount AS price, record.price.currency AS currency,
       record.status AS status,
       CASE record.priority WHEN 'HIGH' THEN 9 WHEN 'MEDIUM' THEN 5 WHEN 'LOW' THEN 1 END::INTEGER AS priority,
       record.shipping.city AS shipping_city, record.shipping.point.latitude AS shipping_geo_latitude,
       record.shipping.point.longitude AS shipping_geo_longitude, record.maker.id AS maker_id,
       record.stock AS stock, record.weight_kg AS weight_kg, record.thumbnail AS thumbnail,
       record.available_from AS available_from, record.updated_at AS updated_at
FROM pos WHERE record IS NOT NULL
