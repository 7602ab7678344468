-- DuckDB. Key text: valid UTF-8 sequences are kept, every other byte becomes U+FFFD.
WITH latest AS (
    SELECT key, arg_max("count", batch_id) AS "count", max(batch_id) AS batch_id
    FROM count_changes GROUP BY key
)
SELECT key, "count", batch_id FROM latest
