-- Non-blank source lines against request documents, with a verdict.
WITH s AS (SELECT count(*)::BIGINT AS n FROM access_lines
           WHERE value IS NOT NULL AND regexp_replace(value, '[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') <> ''),
k AS (SELECT count(*)::BIGINT AS n FROM weblog_docs)
SELECT s.n AS source_rows, k.n AS sink_rows, (s.n - k.n)::BIGINT AS loss,
       CASE WHEN s.n = 0 THEN 0.0 ELSE 100.0 * (s.n - k.n) / s.n END AS loss_percent,
       CASE WHEN s.n = k.n THEN 'zero_loss' WHEN s.n > k.n THEN 'loss' ELSE 'surplus' END AS verdict
FROM s, k
