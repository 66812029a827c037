-- Per load: batches and rows sent against stored, and whether every batch matches.
WITH b AS ({batch_reconciliation})
SELECT load_id, count(rows_sent)::BIGINT AS batches_logged, count(*) FILTER (WHERE rows_stored > 0)::BIGINT AS batches_stored,
  coalesce(sum(rows_sent), 0)::BIGINT AS rows_sent, sum(rows_stored)::BIGINT AS rows_stored,
  bool_and(status = 'match') AS reconciled
FROM b GROUP BY load_id
