-- Requests, errors, bytes and distinct clients per UTC day.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes, count(DISTINCT ip_address)::BIGINT AS clients
FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1
