-- What becomes of each purchase order, and the products of its lines.
WITH o AS (SELECT DISTINCT ON (order_id) order_id, route, lines FROM purchase_orders),
r AS (SELECT o.order_id, o.lines, t.target_schema, coalesce(t.enabled, false) AS open FROM o LEFT JOIN tenant_routes t USING (route)),
l AS (SELECT order_id, target_schema, unnest(generate_series(1, len(lines))) AS line_no, unnest(lines) AS line FROM r WHERE open),
p AS (SELECT target_schema, sku, min(id) AS id FROM product_store GROUP BY ALL),
j AS (SELECT l.order_id, min(l.line_no) FILTER (p.id IS NULL) AS bad_line, list(p.id ORDER BY l.line_no) AS ids
      FROM l LEFT JOIN p ON p.target_schema = l.target_schema AND p.sku = l.line.sku GROUP BY l.order_id)
SELECT r.order_id, r.target_schema,
  CASE WHEN NOT r.open THEN 'bad_route' WHEN j.bad_line IS NOT NULL THEN 'bad_line' ELSE 'loaded' END AS outcome,
  j.bad_line::INTEGER AS bad_line, CASE WHEN r.open AND j.bad_line IS NULL THEN coalesce(j.ids, []) END AS product_ids
FROM r LEFT JOIN j USING (order_id)
