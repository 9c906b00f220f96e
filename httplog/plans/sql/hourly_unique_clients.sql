-- Distinct clients and requests per UTC hour, empty hours with zeros.
WITH t AS (SELECT epoch_us("timestamp") // 3600000000 AS h, ip_address FROM weblog_docs WHERE "timestamp" IS NOT NULL),
agg AS (SELECT h, count(DISTINCT ip_address)::BIGINT AS clients, count(*)::BIGINT AS requests FROM t GROUP BY 1),
spine AS (SELECT r.range AS h FROM (SELECT min(h) lo, max(h) hi FROM t) b, range(b.lo, b.hi + 1) AS r)
SELECT make_timestamp(spine.h * 3600000000) AS hour_start, coalesce(clients, 0)::BIGINT AS clients,
       coalesce(requests, 0)::BIGINT AS requests
FROM spine LEFT JOIN agg USING (h)
