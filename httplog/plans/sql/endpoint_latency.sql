-- Nearest-rank p50, p95, p99 of response time per endpoint.
WITH r AS (SELECT endpoint, response_ms AS ms, row_number() OVER (PARTITION BY endpoint ORDER BY response_ms) AS i,
                  count(*) OVER (PARTITION BY endpoint) AS n FROM timed_docs WHERE response_ms IS NOT NULL)
SELECT endpoint, max(n)::BIGINT AS measured, min(ms) FILTER (100 * i >= 50 * n) AS p50_ms,
       min(ms) FILTER (100 * i >= 95 * n) AS p95_ms, min(ms) FILTER (100 * i >= 99 * n) AS p99_ms
FROM r GROUP BY endpoint
