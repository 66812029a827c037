-- Per route, the ten skus asked for by the most lookup calls (ties: more keys sent, then sku).
SELECT route, CAST(rank AS INTEGER) AS rank, sku, calls, keys_sent
FROM (
    SELECT route, sku, calls, keys_sent,
           row_number() OVER (PARTITION BY route ORDER BY calls DESC, keys_sent DESC, sku) AS rank
    FROM (
        SELECT route, sku, COUNT(DISTINCT request_id) AS calls, CAST(COUNT(*) AS BIGINT) AS keys_sent
        FROM lookup_keys
        WHERE sku IS NOT NULL
        GROUP BY route, sku
    )
)
WHERE rank <= 10
