-- Requests per status class (hundreds digit + 'xx') and share.
SELECT (status_code // 100)::VARCHAR || 'xx' AS status_class, count(*)::BIGINT AS requests,
       count(*) / sum(count(*)) OVER () AS share
FROM weblog_docs WHERE status_code IS NOT NULL GROUP BY 1
