-- Per lookup call: keys sent, distinct keys, outcome and matched rows.
WITH calls AS (SELECT request_id, min(route) AS route, count(*) AS keys_sent,
                      count(DISTINCT sku) AS distinct_keys, bool_or(sku IS NULL) AS has_null
               FROM lookup_keys GROUP BY request_id),
answers AS ({all_request_answers}),
matched AS (SELECT request_id, count(*) AS n FROM answers GROUP BY request_id)
SELECT c.request_id, c.route, c.keys_sent::BIGINT AS keys_sent, c.distinct_keys::BIGINT AS distinct_keys,
  CASE WHEN r.route IS NULL OR c.has_null THEN 'error' ELSE 'success' END AS outcome,
  CASE WHEN r.route IS NULL OR c.has_null THEN NULL ELSE coalesce(m.n, 0) END::BIGINT AS matched_rows
FROM calls c LEFT JOIN tenant_routes r ON c.route = r.route AND r.enabled LEFT JOIN matched m USING (request_id)
