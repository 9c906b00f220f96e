-- Per client: requests, errors, bytes, distinct endpoints, first and last time.
SELECT ip_address, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes, count(DISTINCT endpoint)::BIGINT AS endpoints,
       timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen
FROM weblog_docs GROUP BY 1
