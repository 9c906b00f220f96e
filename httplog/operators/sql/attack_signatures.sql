-- Shortest field patterns that match at least 1% of all flood requests and hardly any bystander.
WITH r AS (SELECT *, count(*) OVER (PARTITION BY ip_address, epoch_us(timestamp) // 10000000) > 100 AS attack FROM weblog_docs WHERE timestamp IS NOT NULL),
s AS (SELECT *, bool_or(attack) OVER (PARTITION BY ip_address) AS attacker FROM r),
p AS (SELECT http_method, endpoint, protocol, referer, user_agent, count(*) FILTER (attack) AS a, count(*) FILTER (NOT attack) AS b,
    GROUPING(http_method, endpoint, protocol, referer, user_agent) AS g
  FROM s WHERE attack OR NOT attacker GROUP BY CUBE (http_method, endpoint, protocol, referer, user_agent)),
u AS (SELECT * FROM p WHERE g < 31 AND a > 0 AND 100 * a >= (SELECT a FROM p WHERE g = 31) AND 10 * a >= 9 * (a + b))
SELECT http_method, endpoint, protocol, referer, user_agent, a AS attack_requests, b AS bystander_requests FROM u
WHERE NOT EXISTS (SELECT 1 FROM u AS v WHERE v.g <> u.g AND v.g & u.g = u.g
  AND coalesce(v.http_method = u.http_method, true) AND coalesce(v.endpoint = u.endpoint, true) AND coalesce(v.protocol = u.protocol, true)
  AND coalesce(v.referer = u.referer, true) AND coalesce(v.user_agent = u.user_agent, true))
