-- Dates and UTC instants in ISO form with seconds always present.
SELECT target_schema, id,
  coalesce(CAST(available_from AS VARCHAR), '\N') AS available_from_text,
  CASE WHEN updated_at IS NULL THEN '\N' ELSE
    strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN ''
            WHEN epoch_us(updated_at) % 1000 = 0 THEN '.' || lpad(CAST((epoch_us(updated_at) % 1000000) // 1000 AS VARCHAR), 3, '0')
            ELSE '.' || lpad(CAST(epoch_us(updated_at) % 1000000 AS VARCHAR), 6, '0') END
    || 'Z' END AS updated_at_text
FROM product_store
