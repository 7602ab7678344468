-- DuckDB. Key text: valid UTF-8 sequences are kept, every other byte becomes U+FFFD.
WITH pos AS (
    SELECT topic, "partition", max(next_offset) AS next_offset
    FROM committed_offsets WHERE app_id = 'acct-counter' AND topic IN ('user', 'user-eu') GROUP BY 1, 2
),
ends AS (
    SELECT topic, "partition", max("offset") + 1 AS log_next
    FROM topic_log WHERE topic IN ('user', 'user-eu') GROUP BY 1, 2
)
SELECT 'acct-counter' AS app_id, coalesce(p.topic, e.topic) AS topic, coalesce(p."partition", e."partition") AS "partition",
       CASE WHEN p.next_offset IS NULL THEN e.log_next WHEN e.log_next IS NULL THEN p.next_offset
            ELSE greatest(p.next_offset, e.log_next) END AS next_offset
FROM pos p FULL OUTER JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
