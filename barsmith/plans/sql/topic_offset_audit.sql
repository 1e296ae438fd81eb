-- Per topic partition: repeats and missing offsets.
SELECT partition, count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM trade_messages
GROUP BY partition
