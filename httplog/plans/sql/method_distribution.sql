-- Five commonest methods with their share of the rows shown.
WITH top AS (
  SELECT http_method, count(*)::BIGINT AS requests FROM weblog_docs
  WHERE http_method IS NOT NULL GROUP BY 1 ORDER BY requests DESC, http_method LIMIT 5)
SELECT (row_number() OVER (ORDER BY requests DESC, http_method))::INTEGER AS rank, http_method, requests,
       requests / sum(requests) OVER () AS share
FROM top
