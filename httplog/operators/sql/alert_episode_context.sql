-- Attack episodes with the attacker's requests between their start and end.
WITH a AS (SELECT ip_address, epoch_us(attack_time) AS us, max(request_count) AS c FROM timed_alerts GROUP BY 1, 2),
g AS (SELECT *, us - 10000000 * row_number() OVER (PARTITION BY ip_address, us % 10000000 ORDER BY us) AS island FROM a),
e AS (SELECT ip_address, min(us) AS lo, max(us) + 10000000 AS hi, count(*) AS windows, sum(c) AS alerted FROM g GROUP BY ip_address, island),
d AS (SELECT e.ip_address, e.lo, t.endpoint, count(*) AS n, count(*) FILTER (status_code >= 400) AS errors, sum(response_size_bytes) AS bytes
      FROM e JOIN timed_docs t ON t.ip_address = e.ip_address AND epoch_us(t.timestamp) >= lo AND epoch_us(t.timestamp) < hi GROUP BY ALL),
s AS (SELECT ip_address, lo, sum(n) AS requests, count(endpoint) AS endpoints, sum(errors) AS errors, sum(bytes) AS bytes,
             first(endpoint ORDER BY n DESC, endpoint) AS top FROM d GROUP BY ALL)
SELECT e.ip_address, make_timestamp(e.lo) AS episode_start, make_timestamp(hi) AS episode_end, windows::BIGINT AS windows,
       alerted::BIGINT AS alerted_requests, coalesce(requests, 0)::BIGINT AS requests, coalesce(endpoints, 0)::BIGINT AS endpoints,
       coalesce(errors, 0)::BIGINT AS errors, coalesce(bytes, 0)::BIGINT AS bytes, top AS top_endpoint
FROM e LEFT JOIN s ON s.ip_address = e.ip_address AND s.lo = e.lo
