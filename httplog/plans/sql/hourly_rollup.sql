-- Requests, bytes and distinct clients per (hour, endpoint, method, status).
SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start, endpoint, http_method,
       status_code, count(*)::BIGINT AS requests, coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes,
       count(DISTINCT ip_address)::BIGINT AS clients
FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
