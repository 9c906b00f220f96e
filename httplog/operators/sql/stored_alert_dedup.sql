-- One alert per (window, client, type) with the largest count and the copies.
SELECT timezone('UTC', attack_time) AS attack_time, ip_address, alert_type, max(request_count)::BIGINT AS request_count,
       count(*)::BIGINT AS copies
FROM alert_docs GROUP BY 1, 2, 3
