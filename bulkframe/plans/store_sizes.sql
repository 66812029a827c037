-- Rows, distinct products, loads and (load, batch) pairs per tenant schema of the store.
SELECT target_schema,
       COUNT(*) AS stored_rows,
       COUNT(DISTINCT id) AS products,
       COUNT(DISTINCT load_id) AS loads,
       COUNT(DISTINCT (load_id, batch_no)) FILTER (WHERE load_id IS NOT NULL AND batch_no IS NOT NULL) AS batches,
       MIN(updated_at) AS first_update,
       MAX(updated_at) AS last_update
FROM product_store
GROUP BY target_schema
