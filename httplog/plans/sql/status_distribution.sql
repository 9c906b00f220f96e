-- Ten commonest status codes with their share of the rows shown.
WITH top AS (
  SELECT status_code, count(*)::BIGINT AS requests FROM weblog_docs
  WHERE status_code IS NOT NULL GROUP BY 1 ORDER BY requests DESC, status_code LIMIT 10)
SELECT (row_number() OVER (ORDER BY requests DESC, status_code))::INTEGER AS rank, status_code, requests,
       requests / sum(requests) OVER () AS share
FROM top
