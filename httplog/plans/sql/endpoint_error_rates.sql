-- Per endpoint: requests, 4xx, 5xx-and-above and the error ratio.
SELECT endpoint, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE status_code >= 500)::BIGINT AS server_errors,
       (count(*) FILTER (WHERE status_code >= 400)) / count(*) AS error_rate
FROM weblog_docs GROUP BY 1
