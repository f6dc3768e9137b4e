-- Every valid replay message as one paper row, redeliveries included.
WITH txt AS (
  SELECT topic, try(decode(value)) AS t FROM paper_messages
)
SELECT t->>'$.id' AS id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
       t->>'$.abstract' AS abstract, t->>'$.submitted' AS submitted, t->>'$.update_date' AS update_date
FROM txt
WHERE topic = 'replay'
  AND CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
           THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
