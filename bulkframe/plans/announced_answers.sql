-- The outcome of every announced or unannounced lookup call once all its keys have arrived.
WITH calls AS (SELECT DISTINCT request_id, route, keys_sent FROM lookup_calls),
keys AS (SELECT k.request_id, k.sku, c.keys_sent FROM (SELECT DISTINCT request_id, key_pos, sku FROM lookup_keys) k
         LEFT JOIN calls c USING (request_id) WHERE c.request_id IS NULL OR k.key_pos BETWEEN 1 AND c.keys_sent),
ids AS (SELECT request_id FROM calls UNION SELECT request_id FROM lookup_keys),
judged AS (
  SELECT i.request_id, (SELECT count(*) FROM keys k WHERE k.request_id = i.request_id) AS keys_received, c.keys_sent,
         c.request_id IS NULL AS unannounced, r.target_schema,
         EXISTS (SELECT 1 FROM keys k WHERE k.request_id = i.request_id AND k.sku IS NULL) AS null_key
  FROM ids i LEFT JOIN calls c USING (request_id) LEFT JOIN tenant_routes r ON r.route = c.route AND r.enabled),
named AS (SELECT *, CASE WHEN unannounced THEN 'unannounced' WHEN keys_received < keys_sent THEN 'incomplete'
                         WHEN target_schema IS NULL OR null_key THEN 'rejected' ELSE 'answered' END AS status FROM judged),
matches AS (SELECT n.request_id, count(*) AS n FROM named n
            JOIN (SELECT DISTINCT request_id, sku FROM keys) k USING (request_id)
            JOIN product_store p ON p.target_schema = n.target_schema AND p.sku = k.sku
            WHERE n.status = 'answered' GROUP BY ALL)
SELECT n.request_id, n.keys_received, n.status, CASE WHEN n.status = 'answered' THEN coalesce(m.n, 0) END AS matched_rows
FROM named n LEFT JOIN matches m USING (request_id)
