-- The embedded shipping address flattened into prefixed columns; one row per message.
SELECT DISTINCT feed_seq, record.shipping.city AS shipping_city,
       record.shipping.point.latitude AS shipping_geo_latitude, record.shipping.point.longitude AS shipping_geo_longitude
FROM product_feed WHERE record IS NOT NULL
