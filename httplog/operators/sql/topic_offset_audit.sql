-- Per topic partition: records, offset range, gaps, null payloads, arrival span.
SELECT topic, "partition", count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM topic_records GROUP BY 1, 2
