-- Windows above 100 requests with the client's endpoints, errors, bytes and top endpoint.
WITH r AS (SELECT ip_address, epoch_us("timestamp") // 10000000 AS k, endpoint, status_code, response_size_bytes
           FROM weblog_docs WHERE "timestamp" IS NOT NULL),
e AS (SELECT k, ip_address, endpoint, count(*) AS n FROM r GROUP BY 1, 2, 3),
top AS (SELECT k, ip_address, arg_min(endpoint, (-n, endpoint IS NULL, endpoint)) AS top_endpoint
        FROM e GROUP BY 1, 2)
SELECT make_timestamp(r.k * 10000000) AS attack_time, r.ip_address, count(*)::BIGINT AS request_count,
       count(DISTINCT r.endpoint)::BIGINT AS endpoints, count(*) FILTER (WHERE r.status_code >= 400)::BIGINT AS errors,
       coalesce(sum(r.response_size_bytes), 0)::BIGINT AS bytes, any_value(top.top_endpoint) AS top_endpoint
FROM r JOIN top USING (k, ip_address) GROUP BY r.k, r.ip_address HAVING count(*) > 100
