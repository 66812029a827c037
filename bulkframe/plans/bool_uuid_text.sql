-- Canonical lower-case UUIDs, and booleans from stock and the schema's route.
SELECT s.target_schema, s.id, lower(s.id) AS id_text,
  CASE WHEN s.stock IS NULL THEN '\N' WHEN s.stock > 0 THEN 'true' ELSE 'false' END AS in_stock_text,
  CASE WHEN r.enabled IS NULL THEN '\N' WHEN r.enabled THEN 'true' ELSE 'false' END AS enabled_text
FROM product_store s LEFT JOIN (SELECT target_schema, bool_or(enabled) AS enabled FROM tenant_routes GROUP BY 1) r
  ON s.target_schema = r.target_schema
