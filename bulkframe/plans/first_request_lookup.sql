-- Stored rows of the first call's tenant schema matching its keys on {on}.
WITH q AS (SELECT * FROM lookup_keys WHERE request_id = (SELECT min(request_id) FROM lookup_keys)),
s AS (SELECT target_schema FROM tenant_routes WHERE enabled AND route = (SELECT min(route) FROM q))
SELECT p.* FROM product_store p
WHERE p.target_schema = (SELECT target_schema FROM s)
  AND EXISTS (SELECT 1 FROM q WHERE {match})
