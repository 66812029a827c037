-- Per enabled route: the id policy set by its first non-NULL record, and id counts.
WITH recs AS (SELECT route, feed_seq, record.id IS NULL AS generated FROM product_feed WHERE record IS NOT NULL),
first_ AS (SELECT route, arg_min(generated, feed_seq) AS generated, count(*) AS records,
                  count(*) FILTER (WHERE NOT generated) AS with_id FROM recs GROUP BY route)
SELECT r.route,
       CASE WHEN f.generated IS NULL THEN NULL WHEN f.generated THEN 'generated' ELSE 'assigned' END AS policy,
       coalesce(NOT f.generated, false) AS keeps_id, coalesce(f.records, 0)::BIGINT AS records,
       coalesce(f.with_id, 0)::BIGINT AS with_id, (coalesce(f.records, 0) - coalesce(f.with_id, 0))::BIGINT AS without_id
FROM tenant_routes r LEFT JOIN first_ f USING (route) WHERE r.enabled
