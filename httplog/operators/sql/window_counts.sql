-- Requests per client per epoch-aligned 10-second window.
SELECT make_timestamp(epoch_us("timestamp") // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 10000000 * 10000000 + 10000000) AS window_end,
       ip_address, count(*)::BIGINT AS requests
FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
