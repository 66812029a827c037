-- The product store with each product as its newest valid feed record has it.
WITH bad AS (SELECT DISTINCT feed_seq FROM ({feed_violations})
             WHERE rule IN ('type', 'not_null', 'check', 'foreign_key') AND "column" IS DISTINCT FROM 'id'),
newest AS (SELECT n.*, f.updated_at FROM ({newest_rows}) n
           JOIN (SELECT DISTINCT feed_seq, record.updated_at AS updated_at FROM product_feed) f USING (feed_seq)
           QUALIFY row_number() OVER (PARTITION BY n.target_schema, n.sku ORDER BY feed_seq DESC) = 1),
c AS (SELECT p.*, n.updated_at AS new_updated_at,
        n.category AS new_category,
        n.name AS new_name,
        n.description AS new_description,
        n.price AS new_price,
        n.currency AS new_currency,
        n.status AS new_status,
        n.priority AS new_priority,
        n.shipping_city AS new_shipping_city,
        n.shipping_geo_latitude AS new_shipping_geo_latitude,
        n.shipping_geo_longitude AS new_shipping_geo_longitude,
        n.maker_id AS new_maker_id,
        n.stock AS new_stock,
        n.weight_kg AS new_weight_kg,
        n.thumbnail AS new_thumbnail,
        n.available_from AS new_available_from,
        n.feed_seq IS NOT NULL AND n.feed_seq NOT IN (SELECT feed_seq FROM bad) AND (p.category IS DISTINCT FROM n.category
          OR p.name IS DISTINCT FROM n.name
          OR p.description IS DISTINCT FROM n.description
          OR p.price IS DISTINCT FROM n.price
          OR p.currency IS DISTINCT FROM n.currency
          OR p.status IS DISTINCT FROM n.status
          OR p.priority IS DISTINCT FROM n.priority
          OR p.shipping_city IS DISTINCT FROM n.shipping_city
          OR p.shipping_geo_latitude IS DISTINCT FROM n.shipping_geo_latitude
          OR p.shipping_geo_longitude IS DISTINCT FROM n.shipping_geo_longitude
          OR p.maker_id IS DISTINCT FROM n.maker_id
          OR p.stock IS DISTINCT FROM n.stock
          OR p.weight_kg IS DISTINCT FROM n.weight_kg
          OR p.thumbnail IS DISTINCT FROM n.thumbnail
          OR p.available_from IS DISTINCT FROM n.available_from) AS changed
      FROM product_store p LEFT JOIN newest n ON n.target_schema = p.target_schema AND n.sku = p.sku)
SELECT c.id, c.target_schema, c.sku,
  CASE WHEN c.changed THEN c.new_category ELSE c.category END AS category,
  CASE WHEN c.changed THEN c.new_name ELSE c.name END AS name,
  CASE WHEN c.changed THEN c.new_description ELSE c.description END AS description,
  CASE WHEN c.changed THEN c.new_price ELSE c.price END AS price,
  CASE WHEN c.changed THEN c.new_currency ELSE c.currency END AS currency,
  CASE WHEN c.changed THEN c.new_status ELSE c.status END AS status,
  CASE WHEN c.changed THEN c.new_priority ELSE c.priority END AS priority,
  CASE WHEN c.changed THEN c.new_shipping_city ELSE c.shipping_city END AS shipping_city,
  CASE WHEN c.changed THEN c.new_shipping_geo_latitude ELSE c.shipping_geo_latitude END AS shipping_geo_latitude,
  CASE WHEN c.changed THEN c.new_shipping_geo_longitude ELSE c.shipping_geo_longitude END AS shipping_geo_longitude,
  CASE WHEN c.changed THEN c.new_maker_id ELSE c.maker_id END AS maker_id,
  CASE WHEN c.changed THEN c.new_stock ELSE c.stock END AS stock,
  CASE WHEN c.changed THEN c.new_weight_kg ELSE c.weight_kg END AS weight_kg,
  CASE WHEN c.changed THEN c.new_thumbnail ELSE c.thumbnail END AS thumbnail,
  CASE WHEN c.changed THEN c.new_available_from ELSE c.available_from END AS available_from,
  CASE WHEN c.changed THEN coalesce(c.new_updated_at, c.updated_at) ELSE c.updated_at END AS updated_at,
  CASE WHEN c.changed THEN 'refresh' ELSE c.load_id END AS load_id, CASE WHEN c.changed THEN 1 ELSE c.batch_no END AS batch_no
FROM c
