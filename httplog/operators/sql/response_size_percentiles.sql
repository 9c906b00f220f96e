-- Nearest-rank p50, p90, p99 of response size per endpoint.
SELECT endpoint, count(*)::BIGINT AS sizes,
       quantile_disc(response_size_bytes, 0.5)::BIGINT AS p50,
       quantile_disc(response_size_bytes, 0.9)::BIGINT AS p90,
       quantile_disc(response_size_bytes, 0.99)::BIGINT AS p99
FROM weblog_docs WHERE response_size_bytes IS NOT NULL GROUP BY 1
