-- Every violation each enabled route's load would hit, stated row by row.
WITH routes AS (SELECT route, target_schema FROM tenant_routes WHERE enabled),
pos AS (
  SELECT f.route, r.target_schema, f.feed_seq, f.record,
         row_number() OVER (PARTITION BY f.route ORDER BY f.feed_seq) AS position
  FROM product_feed f JOIN routes r ON f.route = r.route),
r AS (
  SELECT route, target_schema, position, feed_seq, record IS NULL AS is_null,
         record.id AS raw_id, lower(record.id) AS id, record.sku AS sku, record.category AS category,
         record.name AS name, record.price.amount AS price, record.price.currency AS currency,
         record.status AS status, record.priority AS priority, record.maker.id AS maker_id,
         record.stock AS stock
  FROM pos),
firsts AS (
  SELECT route,
         min(position) FILTER (WHERE raw_id IS NULL) AS p_gen,
         min(position) FILTER (WHERE raw_id IS NOT NULL) AS p_asg
  FROM r WHERE NOT is_null GROUP BY route),
v AS (
  SELECT route, position, feed_seq, NULL::VARCHAR AS "column", 'null_record' AS rule, NULL::VARCHAR AS sqlstate
  FROM r WHERE is_null
  UNION ALL
  SELECT f.route, r.position, r.feed_seq, 'id', 'mixed_ids', NULL
  FROM firsts f JOIN r ON r.route = f.route AND r.position = greatest(f.p_gen, f.p_asg)
  WHERE f.p_gen IS NOT NULL AND f.p_asg IS NOT NULL
  UNION ALL
  SELECT route, position, feed_seq, 'id', 'type', '22P02' FROM r
  WHERE NOT is_null AND raw_id IS NOT NULL
    AND NOT regexp_full_match(raw_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  UNION ALL
  SELECT route, position, feed_seq, 'status', 'type', '22P02' FROM r
  WHERE NOT is_null AND status IS NOT NULL AND status NOT IN ('ACTIVE', 'DISABLED', 'DISCONTINUED')
  UNION ALL
  SELECT route, position, feed_seq, 'priority', 'type', '22P02' FROM r
  WHERE NOT is_null AND priority IS NOT NULL AND priority NOT IN ('HIGH', 'MEDIUM', 'LOW')
  UNION ALL
  SELECT route, position, feed_seq, 'sku', 'not_null', '23502' FROM r WHERE NOT is_null AND sku IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'category', 'not_null', '23502' FROM r WHERE NOT is_null AND category IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'name', 'not_null', '23502' FROM r WHERE NOT is_null AND name IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'price', 'not_null', '23502' FROM r WHERE NOT is_null AND price IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'currency', 'not_null', '23502' FROM r WHERE NOT is_null AND currency IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'status', 'not_null', '23502' FROM r WHERE NOT is_null AND status IS NULL
  UNION ALL
  SELECT route, position, feed_seq, 'price', 'check', '23514' FROM r WHERE NOT is_null AND price < 0
  UNION ALL
  SELECT route, position, feed_seq, 'stock', 'check', '23514' FROM r WHERE NOT is_null AND stock < 0
  UNION ALL
  SELECT a.route, a.position, a.feed_seq, 'sku', 'unique', '23505' FROM r a
  WHERE NOT a.is_null AND a.sku IS NOT NULL AND (
    EXISTS (SELECT 1 FROM r b WHERE b.route = a.route AND b.sku = a.sku AND b.position < a.position)
    OR EXISTS (SELECT 1 FROM product_store s WHERE s.target_schema = a.target_schema AND s.sku = a.sku))
  UNION ALL
  SELECT a.route, a.position, a.feed_seq, 'id', 'unique', '23505' FROM r a
  WHERE NOT a.is_null AND a.id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM r b WHERE b.route = a.route AND b.id = a.id AND b.position < a.position)
    OR EXISTS (SELECT 1 FROM product_store s WHERE s.target_schema = a.target_schema AND lower(s.id) = a.id))
  UNION ALL
  SELECT route, position, feed_seq, 'maker_id', 'foreign_key', '23503' FROM r
  WHERE NOT is_null AND maker_id IS NOT NULL AND maker_id NOT IN (SELECT maker_id FROM makers WHERE maker_id IS NOT NULL))
SELECT route, position::BIGINT AS position, feed_seq::BIGINT AS feed_seq, "column", rule, sqlstate FROM v
