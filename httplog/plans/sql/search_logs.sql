-- With no search parameter every request document matches, unchanged.
SELECT doc_id, ip_address, timezone('UTC', "timestamp") AS "timestamp", http_method, endpoint, protocol,
       status_code, response_size_bytes, referer, user_agent
FROM weblog_docs
