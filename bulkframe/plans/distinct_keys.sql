-- Each call's distinct key tuples with occurrences and first position.
SELECT request_id, sku, category, count(*)::BIGINT AS occurrences, min(key_pos) AS first_key_pos
FROM lookup_keys WHERE sku IS NOT NULL GROUP BY request_id, sku, category
