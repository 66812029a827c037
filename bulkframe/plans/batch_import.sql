-- Result of a batch-by-batch load of north-shop's feed (batch size 1000).
WITH v AS (SELECT * FROM ({feed_violations}) WHERE route = 'north-shop'),
f AS (SELECT (min(position) - 1) // 1000 + 1 AS failed FROM v),
rows_ AS ({feed_rows}),
kept AS (SELECT * FROM rows_ WHERE (SELECT failed FROM f) IS NULL OR batch_no < (SELECT failed FROM f))
SELECT 'north-shop' AS route, (SELECT target_schema FROM tenant_routes WHERE route = 'north-shop') AS target_schema,
  CASE WHEN (SELECT failed FROM f) IS NULL THEN 'success' ELSE 'error' END AS outcome,
  (SELECT count(*) FROM kept)::BIGINT AS affected_rows, (SELECT count(DISTINCT batch_no) FROM kept)::BIGINT AS batches,
  (SELECT failed FROM f)::BIGINT AS failed_batch
