-- Busiest 10-second window per client and its windows above 100 requests.
WITH w AS (SELECT ip_address, epoch_us("timestamp") // 10000000 AS k, count(*) AS n
           FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT ip_address, max(n)::BIGINT AS peak_requests,
       make_timestamp(arg_min(k, (-n, k)) * 10000000) AS peak_window_start,
       count(*) FILTER (WHERE n > 100)::BIGINT AS windows_over_threshold
FROM w GROUP BY 1
