-- Ten most requested endpoints; ties by binary order.
WITH top AS (
  SELECT endpoint, count(*)::BIGINT AS requests FROM weblog_docs
  WHERE endpoint IS NOT NULL GROUP BY 1 ORDER BY requests DESC, endpoint LIMIT 10)
SELECT (row_number() OVER (ORDER BY requests DESC, endpoint))::INTEGER AS rank, endpoint, requests FROM top
