-- Stored alerts against the requests counted in their window.
WITH a AS (SELECT attack_time, ip_address, max(request_count) AS stored_count FROM alert_docs GROUP BY 1, 2)
SELECT timezone('UTC', a.attack_time) AS attack_time, a.ip_address, a.stored_count::BIGINT AS stored_count,
       count(d.doc_id)::BIGINT AS observed_count,
       CASE WHEN count(d.doc_id) > 100 THEN 'confirmed' ELSE 'unconfirmed' END AS status
FROM a LEFT JOIN weblog_docs d ON d.ip_address = a.ip_address AND d."timestamp" >= a.attack_time
     AND d."timestamp" < a.attack_time + INTERVAL 10 SECOND
GROUP BY 1, 2, 3
