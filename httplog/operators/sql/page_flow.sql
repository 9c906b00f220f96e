-- Where clients go next from each endpoint, within thirty minutes.
WITH r AS (SELECT endpoint, ip_address, epoch_us(timestamp) AS us, lead(epoch_us(timestamp)) OVER w AS next_us, lead(endpoint) OVER w AS following
  FROM weblog_docs WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY ip_address ORDER BY timestamp, doc_id)),
m AS (SELECT endpoint, ip_address, CASE WHEN next_us - us < 1800000000 THEN following END AS next_endpoint FROM r)
SELECT endpoint, next_endpoint, count(*) AS moves, count(DISTINCT ip_address) AS clients, count(*) / sum(count(*)) OVER (PARTITION BY endpoint) AS share
FROM m GROUP BY endpoint, next_endpoint
