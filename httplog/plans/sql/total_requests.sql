-- Number of request documents, copies and null times included.
SELECT count(*)::BIGINT AS requests FROM weblog_docs
