-- How far each application is behind, per partition of the topics it consumes.
WITH positions AS (
  SELECT app_id, topic, partition, max(next_offset) AS next_offset FROM committed_offsets GROUP BY ALL
), log AS (
  SELECT topic, partition, "offset", min("timestamp") AS at FROM topic_log GROUP BY ALL
), places AS (
  SELECT app_id, topic, partition FROM positions
  UNION
  SELECT DISTINCT p.app_id, p.topic, l.partition FROM positions p JOIN log l ON l.topic = p.topic
)
SELECT s.app_id, s.topic, s.partition, p.next_offset, count(l."offset") AS pending, min(l.at) AS oldest_pending
FROM places s
LEFT JOIN positions p ON p.app_id = s.app_id AND p.topic = s.topic AND p.partition = s.partition
LEFT JOIN log l ON l.topic = s.topic AND l.partition = s.partition
  AND (p.next_offset IS NULL OR l."offset" >= p.next_offset)
GROUP BY ALL
