-- Visits per client: a gap of 30 minutes or more without requests starts a new visit.
WITH t AS (
  SELECT ip_address, timezone('UTC', "timestamp") AS ts, status_code, response_size_bytes
  FROM weblog_docs WHERE "timestamp" IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY ip_address ORDER BY ts)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY ip_address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip_address, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes
FROM s GROUP BY ip_address, visit
