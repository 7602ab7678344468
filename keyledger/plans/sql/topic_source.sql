-- DuckDB. Key text: valid UTF-8 sequences are kept, every other byte becomes U+FFFD.
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_log WHERE topic = 'user'
