-- Fields that change when stored products go through COPY CSV and back: none.
SELECT target_schema, id, 'id' AS "column" FROM product_store WHERE false
