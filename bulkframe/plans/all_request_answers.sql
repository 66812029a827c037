-- Every valid lookup call with the stored rows of its schema whose sku it asked for.
WITH valid AS (
  SELECT DISTINCT k.request_id, r.target_schema, k.sku FROM lookup_keys k
  JOIN tenant_routes r ON k.route = r.route AND r.enabled
  WHERE k.request_id NOT IN (SELECT request_id FROM lookup_keys WHERE sku IS NULL))
SELECT v.request_id, p.* FROM valid v JOIN product_store p ON p.target_schema = v.target_schema AND p.sku = v.sku
