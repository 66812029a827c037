-- Status by zero-based declared position; undeclared names are flagged and store NULL.
SELECT DISTINCT feed_seq,
       CASE record.status WHEN 'ACTIVE' THEN 0 WHEN 'DISABLED' THEN 1 WHEN 'DISCONTINUED' THEN 2 END::INTEGER AS status_ordinal,
       CASE WHEN record.status IS NULL THEN NULL ELSE record.status IN ('ACTIVE', 'DISABLED', 'DISCONTINUED') END AS valid
FROM product_feed WHERE record IS NOT NULL
