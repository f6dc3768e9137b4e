-- Messages whose value is not a UTF-8 JSON object with a non-empty string id, with the raw bytes.
WITH txt AS (
  SELECT seq, topic, ts, value, try(decode(value)) AS t FROM paper_messages
)
SELECT seq, topic, ts, value, 'invalid' AS error
FROM txt
WHERE NOT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
               THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
