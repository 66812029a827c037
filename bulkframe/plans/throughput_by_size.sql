-- Items a second by operation and the power of ten that holds the call's size.
WITH calls AS (SELECT DISTINCT * FROM bulk_calls WHERE outcome = 'success'),
sized AS (
  SELECT operation, duration_ms, rows AS items, batches AS parts FROM calls WHERE operation = 'insert'
  UNION ALL
  SELECT operation, duration_ms, keys_sent, 1 FROM calls WHERE operation = 'lookup'),
classed AS (
  SELECT s.*, (SELECT min(p) FROM (SELECT unnest([10, 100, 1000, 10000, 100000, 1000000, 10000000, 100000000]) AS p)
               WHERE p * s.parts >= s.items) AS size_class
  FROM sized s WHERE items > 0 AND parts > 0 AND duration_ms > 0)
SELECT operation, size_class::BIGINT, count(*)::BIGINT AS calls, sum(items)::BIGINT AS items,
       sum(duration_ms) AS duration_ms, 1000 * sum(items) / sum(duration_ms) AS items_per_second
FROM classed GROUP BY operation, size_class
