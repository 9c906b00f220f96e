-- Histogram with the automatic interval: the smallest ladder width giving at
-- most 100 buckets over the span; empty buckets between the first and last
-- non-empty one are filled with 0.
WITH t AS (
  SELECT epoch_us(attack_time) AS us, * FROM alert_docs WHERE attack_time IS NOT NULL AND (TRUE)),
b AS (SELECT min(us) AS lo, max(us) AS hi FROM t),
w AS (
  SELECT lo, hi, (SELECT min(x) FROM unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800,
                                            2592000, 31536000]) AS u(x)
                  WHERE (hi - lo) / 1000000.0 <= x::BIGINT * 100)::BIGINT * 1000000 AS wus
  FROM b WHERE lo IS NOT NULL),
agg AS (SELECT us // wus AS k, count(*) AS v FROM t, w GROUP BY 1),
spine AS (SELECT r.range AS k, wus FROM w, range(lo // wus, hi // wus + 1) AS r)
SELECT make_timestamp(spine.k * spine.wus) AS bucket_start, coalesce(agg.v, 0)::BIGINT AS alerts
FROM spine LEFT JOIN agg ON spine.k = agg.k
