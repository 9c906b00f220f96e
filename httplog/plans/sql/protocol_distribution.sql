-- Requests per protocol text and share of all rows with a protocol.
SELECT protocol, count(*)::BIGINT AS requests,
       count(*) / sum(count(*)) OVER () AS share
FROM weblog_docs WHERE protocol IS NOT NULL GROUP BY 1
