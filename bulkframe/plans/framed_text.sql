-- Text columns framed as COPY CSV fields.
SELECT target_schema, id,
  {frame:sku} AS sku_field, {frame:category} AS category_field, {frame:name} AS name_field,
  {frame:description} AS description_field, {frame:shipping_city} AS shipping_city_field
FROM product_store
