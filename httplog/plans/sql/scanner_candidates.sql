-- Clients that received 404 on at least five distinct endpoints.
SELECT ip_address, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status_code = 404)::BIGINT AS not_found,
       count(DISTINCT endpoint) FILTER (WHERE status_code = 404)::BIGINT AS missing_endpoints,
       (count(*) FILTER (WHERE status_code = 404)) / count(*) AS not_found_ratio
FROM weblog_docs GROUP BY 1 HAVING count(DISTINCT endpoint) FILTER (WHERE status_code = 404) >= 5
