-- Runs of a client's alerts in back-to-back 10-second windows.
WITH a AS (SELECT ip_address, epoch_us(attack_time) AS us, max(request_count) AS c FROM alert_docs GROUP BY 1, 2),
g AS (SELECT *, us // 10000000 - row_number() OVER (PARTITION BY ip_address ORDER BY us) AS island FROM a)
SELECT ip_address, make_timestamp(min(us)) AS episode_start, make_timestamp(max(us) + 10000000) AS episode_end,
       count(*)::BIGINT AS windows, sum(c)::BIGINT AS requests, max(c)::BIGINT AS peak_requests
FROM g GROUP BY ip_address, island
