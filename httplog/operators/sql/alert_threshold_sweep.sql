-- Alerts, alerting clients and their requests for thresholds 50, 60, ..., 200.
WITH w AS (SELECT ip_address, epoch_us("timestamp") // 10000000 AS k, count(*) AS n
           FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
t AS (SELECT range AS threshold FROM range(50, 201, 10))
SELECT t.threshold::BIGINT AS threshold, count(w.n)::BIGINT AS alerts, count(DISTINCT w.ip_address)::BIGINT AS clients,
       coalesce(sum(w.n), 0)::BIGINT AS requests
FROM t LEFT JOIN w ON w.n > t.threshold GROUP BY 1
