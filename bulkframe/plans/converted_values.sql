-- Money struct to amount and currency, priority names to codes; one row per message.
SELECT DISTINCT feed_seq, record.price.amount AS price, record.price.currency AS currency,
       CASE record.priority WHEN 'HIGH' THEN 9 WHEN 'MEDIUM' THEN 5 WHEN 'LOW' THEN 1 END::INTEGER AS priority,
       (record.priority IS NULL OR record.priority IN ('HIGH', 'MEDIUM', 'LOW')) AS priority_valid
FROM product_feed WHERE record IS NOT NULL
