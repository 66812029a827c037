-- What becomes of each tenant's newest feed records when its new products are imported.
WITH n AS ({newest_rows})
SELECT route, sku, feed_seq, CASE
  WHEN EXISTS (SELECT 1 FROM product_store s WHERE s.target_schema = n.target_schema AND s.sku = n.sku) THEN 'stored'
  WHEN NOT coalesce(regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), true)
    OR status NOT IN ('ACTIVE', 'DISABLED', 'DISCONTINUED') OR priority_name NOT IN ('HIGH', 'MEDIUM', 'LOW')
    OR category IS NULL OR name IS NULL OR price IS NULL OR currency IS NULL OR status IS NULL
    OR price < 0 OR stock < 0
    OR (maker_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM makers m WHERE m.maker_id = n.maker_id))
    OR EXISTS (SELECT 1 FROM product_store s WHERE s.target_schema = n.target_schema AND lower(s.id) = n.id)
    OR EXISTS (SELECT 1 FROM n b WHERE b.route = n.route AND b.id = n.id AND b.feed_seq < n.feed_seq) THEN 'rejected'
  ELSE 'appended' END AS outcome
FROM n
