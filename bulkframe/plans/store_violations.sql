-- Broken store rules by (target_schema, id, sku, rule).
WITH v AS (
  SELECT target_schema, id, sku, 'not_null' AS rule FROM product_store
  WHERE id IS NULL OR sku IS NULL OR category IS NULL OR name IS NULL OR price IS NULL OR currency IS NULL OR status IS NULL
  UNION ALL
  SELECT target_schema, id, sku, 'check' FROM product_store WHERE price < 0 OR stock < 0
  UNION ALL
  SELECT target_schema, id, sku, 'unique_id' FROM product_store p
  WHERE id IS NOT NULL AND (SELECT count(*) FROM product_store q WHERE q.target_schema = p.target_schema AND lower(q.id) = lower(p.id)) > 1
  UNION ALL
  SELECT target_schema, id, sku, 'unique_sku' FROM product_store p
  WHERE sku IS NOT NULL AND (SELECT count(*) FROM product_store q WHERE q.target_schema = p.target_schema AND q.sku = p.sku) > 1
  UNION ALL
  SELECT target_schema, id, sku, 'foreign_key' FROM product_store
  WHERE maker_id IS NOT NULL AND maker_id NOT IN (SELECT maker_id FROM makers WHERE maker_id IS NOT NULL))
SELECT target_schema, id, sku, rule, count(*)::BIGINT AS violations FROM v GROUP BY ALL
