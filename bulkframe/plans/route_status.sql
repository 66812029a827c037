-- Every feed route value classified against the tenant routes, compared exactly.
SELECT f.route,
       CASE WHEN r.route IS NULL THEN 'unknown' WHEN r.enabled THEN 'enabled' ELSE 'disabled' END AS status,
       r.target_schema, count(*)::BIGINT AS rows, min(f.feed_seq)::BIGINT AS first_feed_seq
FROM product_feed f LEFT JOIN tenant_routes r ON f.route = r.route
GROUP BY f.route, r.route, r.enabled, r.target_schema
