-- Ten endpoints that sent the most response bytes.
WITH top AS (
  SELECT endpoint, coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes, count(*)::BIGINT AS requests
  FROM weblog_docs WHERE endpoint IS NOT NULL GROUP BY 1 ORDER BY bytes DESC, endpoint LIMIT 10)
SELECT (row_number() OVER (ORDER BY bytes DESC, endpoint))::INTEGER AS rank, endpoint, bytes, requests FROM top
