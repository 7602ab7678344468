-- DuckDB. Key text: valid UTF-8 sequences are kept, every other byte becomes U+FFFD.
SELECT key,
       arg_max("count", batch_id) FILTER (WHERE batch_id <= 23) AS previous_count,
       arg_max("count", batch_id) AS "count",
       max(batch_id) AS batch_id
FROM count_changes GROUP BY key HAVING max(batch_id) > 23
