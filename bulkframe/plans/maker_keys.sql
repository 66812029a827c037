-- The maker reference replaced by its key; one row per message.
SELECT DISTINCT feed_seq, record.maker.id AS maker_id FROM product_feed WHERE record IS NOT NULL
