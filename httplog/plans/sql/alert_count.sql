-- Number of alert documents, repeats included.
SELECT count(*)::BIGINT AS alerts FROM alert_docs
