-- Groups of two or more documents equal in all nine fields (nulls equal).
SELECT ip_address, timezone('UTC', "timestamp") AS "timestamp", http_method, endpoint, protocol, status_code,
       response_size_bytes, referer, user_agent, count(*)::BIGINT AS copies, min(doc_id) AS first_doc_id
FROM weblog_docs GROUP BY ALL HAVING count(*) >= 2
