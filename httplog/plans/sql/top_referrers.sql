-- Ten commonest referrers; '-' and '' are ordinary values.
WITH top AS (
  SELECT referer, count(*)::BIGINT AS requests FROM weblog_docs
  WHERE referer IS NOT NULL GROUP BY 1 ORDER BY requests DESC, referer LIMIT 10)
SELECT (row_number() OVER (ORDER BY requests DESC, referer))::INTEGER AS rank, referer, requests FROM top
