-- Bytes as \x and lower-case hex.
SELECT target_schema, id, CASE WHEN thumbnail IS NULL THEN '\N' ELSE '\x' || lower(hex(thumbnail)) END AS thumbnail_text
FROM product_store
