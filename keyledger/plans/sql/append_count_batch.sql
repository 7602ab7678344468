-- DuckDB. Key text: valid UTF-8 sequences are kept, every other byte becomes U+FFFD.
WITH log AS (
    SELECT topic, "partition", "offset", "timestamp", key AS raw_key, value,
           CASE WHEN key IS NULL THEN NULL ELSE decode(unhex(replace(regexp_replace(regexp_replace(hex(key),
         '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F4[89][0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|([0-9A-F]{2})',
         '\1-\2;', 'g'), '-([0-9A-F]{2});', 'EFBFBD', 'g'), '-;', ''))) END AS key
    FROM topic_log WHERE topic IN ('user')
),
pos AS (
    SELECT topic, "partition", max(next_offset) AS next_offset
    FROM committed_offsets WHERE app_id = 'acct-counter' AND topic IN ('user') GROUP BY 1, 2
),
fresh AS (
    SELECT l.* FROM log l LEFT JOIN pos p ON p.topic = l.topic AND p."partition" = l."partition"
    WHERE p.next_offset IS NULL OR l."offset" >= p.next_offset
),
latest AS (
    SELECT key, arg_max("count", batch_id) AS "count", max(batch_id) AS batch_id
    FROM count_changes GROUP BY key
),
new AS (SELECT key, count(*) AS n FROM fresh WHERE key IS NOT NULL GROUP BY key)
SELECT n.key, coalesce(l."count", 0) + n.n AS "count", (SELECT max(batch_id) + 1 FROM count_changes) AS batch_id
FROM new n LEFT JOIN latest l ON l.key = n.key
