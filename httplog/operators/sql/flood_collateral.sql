-- Requests, server errors and p95 response time of uninvolved clients, ten minutes before and during each attack episode.
WITH a AS (SELECT DISTINCT ip_address, epoch_us(attack_time) AS us FROM timed_alerts),
g AS (SELECT *, us - 10000000 * row_number() OVER (PARTITION BY ip_address, us % 10000000 ORDER BY us) AS island FROM a),
e AS (SELECT ip_address, min(us) AS lo, max(us) + 10000000 AS hi FROM g GROUP BY ip_address, island),
q AS (SELECT epoch_us(timestamp) AS us, response_ms AS ms, status_code >= 500 AS bad FROM timed_docs
      WHERE timestamp IS NOT NULL AND ip_address NOT IN (SELECT ip_address FROM timed_alerts)),
m AS (SELECT e.*, q.ms, q.bad, q.us >= lo AS during FROM e JOIN q ON q.us >= lo - 600000000 AND q.us < hi),
r AS (SELECT *, row_number() OVER (PARTITION BY ip_address, lo, during ORDER BY ms NULLS LAST) AS i,
             count(ms) OVER (PARTITION BY ip_address, lo, during) AS n FROM m)
SELECT e.ip_address, make_timestamp(e.lo) AS episode_start, make_timestamp(e.hi) AS episode_end,
       count(*) FILTER (NOT during) AS requests_before, count(*) FILTER (during) AS requests_during,
       count(*) FILTER (NOT during AND bad) AS errors_before, count(*) FILTER (during AND bad) AS errors_during,
       min(ms) FILTER (NOT during AND 100 * i >= 95 * n) AS p95_ms_before, min(ms) FILTER (during AND 100 * i >= 95 * n) AS p95_ms_during
FROM e LEFT JOIN r ON r.ip_address = e.ip_address AND r.lo = e.lo GROUP BY ALL
