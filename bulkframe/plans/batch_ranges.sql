-- Every route value's feed cut into batches of 1000 consecutive positions.
WITH pos AS (SELECT route, row_number() OVER (PARTITION BY route ORDER BY feed_seq) AS position FROM product_feed)
SELECT route, ((position - 1) // 1000 + 1)::BIGINT AS batch_no, min(position)::BIGINT AS first_position,
       max(position)::BIGINT AS last_position, count(*)::BIGINT AS rows
FROM pos GROUP BY route, batch_no
