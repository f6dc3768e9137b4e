-- The first valid live message per paper id (smallest seq); later copies and revisions are ignored.
WITH txt AS (
  SELECT seq, topic, try(decode(value)) AS t FROM paper_messages
), dec AS (
  SELECT seq, topic, t FROM txt
  WHERE CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
             THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
), firsts AS (
  SELECT t->>'$.id' AS id, min(seq) AS seq, arg_min(t, seq) AS t FROM dec WHERE topic = 'live' GROUP BY 1
)
SELECT seq, id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
       t->>'$.abstract' AS abstract, t->>'$.submitted' AS submitted, t->>'$.update_date' AS update_date
FROM firsts
