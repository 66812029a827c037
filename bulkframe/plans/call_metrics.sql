-- Calls, time, rows and batches by operation and outcome, each call once.
WITH calls AS (SELECT DISTINCT * FROM bulk_calls)
SELECT operation, outcome, count(*)::BIGINT AS calls, coalesce(sum(duration_ms), 0)::DOUBLE AS duration_ms,
  coalesce(sum(CASE WHEN outcome = 'success' THEN rows END), 0)::BIGINT AS rows,
  coalesce(sum(CASE WHEN outcome = 'success' AND operation = 'insert' THEN batches END), 0)::BIGINT AS batches
FROM calls GROUP BY operation, outcome
