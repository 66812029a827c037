-- Integers and decimals as exact plain text; NULL as a bare \N.
SELECT target_schema, id,
  coalesce(CAST(price AS VARCHAR), '\N') AS price_text, coalesce(CAST(priority AS VARCHAR), '\N') AS priority_text,
  coalesce(CAST(maker_id AS VARCHAR), '\N') AS maker_id_text, coalesce(CAST(stock AS VARCHAR), '\N') AS stock_text
FROM product_store
