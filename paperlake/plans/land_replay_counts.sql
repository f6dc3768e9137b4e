-- Replay messages consumed by one landing, and how many of them were not valid paper JSON.
WITH txt AS (
  SELECT try(decode(value)) AS t FROM paper_messages WHERE topic = 'replay'
)
SELECT CAST(count(*) AS BIGINT) AS consumed,
       CAST(count(*) FILTER (WHERE NOT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
                                            THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0
                                            ELSE false END) AS BIGINT) AS invalid
FROM txt
