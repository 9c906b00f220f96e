-- Each UTC hour's requests against the mean and population spread of the same hour of day.
WITH t AS (SELECT epoch_us("timestamp") // 3600000000 AS h FROM weblog_docs WHERE "timestamp" IS NOT NULL),
agg AS (SELECT h, count(*) AS n FROM t GROUP BY 1),
spine AS (SELECT r.range AS h FROM (SELECT min(h) lo, max(h) hi FROM t) b, range(b.lo, b.hi + 1) AS r),
hours AS (SELECT spine.h, coalesce(agg.n, 0)::BIGINT AS requests FROM spine LEFT JOIN agg USING (h)),
base AS (SELECT h % 24 AS hod, avg(requests) AS m, stddev_pop(requests) AS s FROM hours GROUP BY 1)
SELECT make_timestamp(hours.h * 3600000000) AS hour_start, requests, m AS baseline_mean, s AS baseline_std,
       CASE WHEN s <> 0 THEN (requests - m) / s END AS z_score
FROM hours JOIN base ON hours.h % 24 = base.hod
