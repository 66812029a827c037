-- Rows sent against rows stored, per load and batch.
WITH stored AS (SELECT load_id, batch_no, count(*) AS rows_stored, min(target_schema) AS target_schema
                FROM product_store GROUP BY 1, 2),
logged AS (SELECT DISTINCT load_id, batch_no, target_schema, rows_sent FROM load_manifest)
SELECT coalesce(s.load_id, l.load_id) AS load_id, coalesce(s.batch_no, l.batch_no) AS batch_no,
  coalesce(s.target_schema, l.target_schema) AS target_schema, l.rows_sent::BIGINT AS rows_sent,
  coalesce(s.rows_stored, 0)::BIGINT AS rows_stored,
  CASE WHEN s.load_id IS NULL THEN 'not_stored' WHEN l.load_id IS NULL THEN 'not_logged'
       WHEN l.rows_sent = s.rows_stored THEN 'match' ELSE 'count_mismatch' END AS status
FROM stored s FULL OUTER JOIN logged l ON s.load_id = l.load_id AND s.batch_no = l.batch_no
