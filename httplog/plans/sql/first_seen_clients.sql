-- Per UTC day: active clients and clients first seen that day.
WITH p AS (SELECT DISTINCT ip_address, CAST(timezone('UTC', "timestamp") AS DATE) AS day
           FROM weblog_docs WHERE "timestamp" IS NOT NULL),
f AS (SELECT ip_address, min(day) AS first_day FROM p GROUP BY 1)
SELECT day, count(*)::BIGINT AS active_clients, count(*) FILTER (WHERE day = first_day)::BIGINT AS new_clients
FROM p JOIN f USING (ip_address) GROUP BY 1
