-- Per enabled route: feed rows, violations, first bad position and batch (batch size 1000).
WITH v AS ({feed_violations}),
agg AS (SELECT route, count(*) AS violations, min(position) AS first_bad_position FROM v GROUP BY route),
rows_ AS (SELECT route, count(*) AS rows FROM product_feed GROUP BY route)
SELECT r.route, coalesce(rows_.rows, 0)::BIGINT AS rows, coalesce(agg.violations, 0)::BIGINT AS violations,
       agg.first_bad_position::BIGINT AS first_bad_position,
       ((agg.first_bad_position - 1) // 1000 + 1)::BIGINT AS first_bad_batch
FROM tenant_routes r LEFT JOIN rows_ USING (route) LEFT JOIN agg USING (route)
WHERE r.enabled
