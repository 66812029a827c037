-- Calls with a NULL key part: the first such position and which part (sku first).
SELECT request_id, min(key_pos) AS key_pos, arg_min(CASE WHEN sku IS NULL THEN 'sku' ELSE 'category' END, key_pos) AS "column"
FROM lookup_keys WHERE sku IS NULL OR category IS NULL GROUP BY request_id
