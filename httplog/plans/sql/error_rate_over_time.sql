-- Hourly requests, errors and error ratio, empty hours with zeros.
WITH t AS (SELECT epoch_us("timestamp") // 3600000000 AS h, status_code FROM weblog_docs WHERE "timestamp" IS NOT NULL),
agg AS (SELECT h, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors
        FROM t GROUP BY 1),
spine AS (SELECT r.range AS h FROM (SELECT min(h) lo, max(h) hi FROM t) b, range(b.lo, b.hi + 1) AS r)
SELECT make_timestamp(spine.h * 3600000000) AS bucket_start, coalesce(requests, 0)::BIGINT AS requests,
       coalesce(errors, 0)::BIGINT AS errors,
       CASE WHEN coalesce(requests, 0) > 0 THEN errors / requests END AS error_rate
FROM spine LEFT JOIN agg USING (h)
