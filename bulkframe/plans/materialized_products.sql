-- Nested product records rebuilt from the first call's sku lookup.
WITH rows_ AS ({sku_lookup})
SELECT id, sku, category, name, description, {'amount': price, 'currency': currency} AS price, status,
  CASE priority WHEN 9 THEN 'HIGH' WHEN 5 THEN 'MEDIUM' WHEN 1 THEN 'LOW' END AS priority,
  CASE WHEN shipping_city IS NULL AND shipping_geo_latitude IS NULL AND shipping_geo_longitude IS NULL THEN NULL
       ELSE {'city': shipping_city, 'point': CASE WHEN shipping_geo_latitude IS NULL AND shipping_geo_longitude IS NULL
             THEN NULL ELSE {'latitude': shipping_geo_latitude, 'longitude': shipping_geo_longitude} END} END AS shipping,
  CASE WHEN maker_id IS NULL THEN NULL ELSE {'id': maker_id} END AS maker,
  stock, weight_kg, thumbnail, available_from, updated_at
FROM rows_
