-- Windows [s, s + 10 s) for every second s holding more than 100 requests of one client.
WITH s AS (SELECT ip_address, epoch_us("timestamp") // 1000000 AS sec, count(*) AS n
           FROM weblog_docs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
f AS (SELECT ip_address, sec - o.range AS k, n FROM s, range(0, 10) AS o)
SELECT make_timestamp(k * 1000000) AS window_start, ip_address, sum(n)::BIGINT AS request_count
FROM f GROUP BY k, ip_address HAVING sum(n) > 100
