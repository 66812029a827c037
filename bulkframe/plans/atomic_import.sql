-- Result of an atomic load of north-shop's feed (batch size 1000).
WITH v AS (SELECT * FROM ({feed_violations}) WHERE route = 'north-shop'),
rows_ AS (SELECT count(*) AS n FROM product_feed WHERE route = 'north-shop' AND record IS NOT NULL),
r AS (SELECT target_schema FROM tenant_routes WHERE route = 'north-shop')
SELECT 'north-shop' AS route, (SELECT target_schema FROM r) AS target_schema,
  CASE WHEN (SELECT count(*) FROM v) > 0 THEN 'error' ELSE 'success' END AS outcome,
  CASE WHEN (SELECT count(*) FROM v) > 0 THEN 0 ELSE (SELECT n FROM rows_) END::BIGINT AS affected_rows,
  CASE WHEN (SELECT count(*) FROM v) > 0 THEN 0 ELSE ((SELECT n FROM rows_) + 999) // 1000 END::BIGINT AS batches,
  (SELECT min(position) FROM v)::BIGINT AS first_bad_position
