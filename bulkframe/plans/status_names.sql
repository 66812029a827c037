-- Status by constant name, flagged when outside the declared values; one row per message.
SELECT DISTINCT feed_seq, record.status AS status,
       CASE WHEN record.status IS NULL THEN NULL ELSE record.status IN ('ACTIVE', 'DISABLED', 'DISCONTINUED') END AS valid
FROM product_feed WHERE record IS NOT NULL
