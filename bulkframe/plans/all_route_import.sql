-- Result of loading every route's feed as one all-or-nothing unit (batch size 1000).
WITH v AS ({feed_violations}),
vals AS (SELECT f.route, r.target_schema, r.enabled, count(*) AS n
         FROM product_feed f LEFT JOIN tenant_routes r ON f.route = r.route GROUP BY 1, 2, 3),
ok AS (SELECT NOT EXISTS (SELECT 1 FROM vals WHERE NOT coalesce(enabled, false))
              AND NOT EXISTS (SELECT 1 FROM v) AS ok),
written AS (SELECT route, count(*) AS n FROM product_feed WHERE record IS NOT NULL GROUP BY route)
SELECT vals.route, vals.target_schema, CASE WHEN (SELECT ok FROM ok) THEN 'success' ELSE 'error' END AS outcome,
  CASE WHEN (SELECT ok FROM ok) THEN coalesce(written.n, 0) ELSE 0 END::BIGINT AS affected_rows,
  CASE WHEN (SELECT ok FROM ok) THEN (coalesce(written.n, 0) + 999) // 1000 ELSE 0 END::BIGINT AS batches
FROM vals LEFT JOIN written USING (route)
