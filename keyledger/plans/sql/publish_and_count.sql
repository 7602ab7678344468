-- DuckDB. Every published row with an id is one record of that key.
SELECT id AS key, count(*) AS "count" FROM publish_rows WHERE id IS NOT NULL GROUP BY id
