-- Requests started in each minute, and the most that were being answered at one instant of it.
WITH r AS (SELECT epoch_us(timestamp) AS a, epoch_us(timestamp) + 1000 * response_ms AS b FROM timed_docs WHERE timestamp IS NOT NULL AND response_ms > 0),
m AS (SELECT a - a % 60000000 AS lo, count(*) AS started FROM r GROUP BY 1),
e AS (SELECT a AS t, 1 AS d FROM r UNION ALL SELECT b, -1 FROM r UNION ALL SELECT lo, 0 FROM m),
l AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n FROM e GROUP BY t)
SELECT make_timestamp(lo) AS minute_start, started, CAST(max(n) AS BIGINT) AS peak_in_flight, make_timestamp(first(t ORDER BY n DESC, t)) AS peak_at
FROM m JOIN l ON t - t % 60000000 = lo GROUP BY lo, started
