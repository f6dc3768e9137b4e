-- Every message with its seven paper fields; values that are not UTF-8 JSON objects with a non-empty
-- string id get null fields and error 'invalid'.
WITH txt AS (
  SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
), flagged AS (
  SELECT seq, topic, ts, t,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
              THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END AS ok
  FROM txt
)
SELECT seq, topic, ts,
       CASE WHEN ok THEN t->>'$.id' END AS id,
       CASE WHEN ok THEN t->>'$.title' END AS title,
       CASE WHEN ok THEN t->>'$.authors' END AS authors,
       CASE WHEN ok THEN t->>'$.categories' END AS categories,
       CASE WHEN ok THEN t->>'$.abstract' END AS abstract,
       CASE WHEN ok THEN t->>'$.submitted' END AS submitted,
       CASE WHEN ok THEN t->>'$.update_date' END AS update_date,
       CASE WHEN NOT ok THEN 'invalid' END AS error
FROM flagged
