-- Per topic: messages, valid, invalid, distinct ids, repeats, late rows, first and last time.
WITH txt AS (
  SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
), flagged AS (
  SELECT seq, topic, ts,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
              THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END AS ok,
         CASE WHEN t IS NOT NULL AND json_valid(t) THEN t->>'$.id' END AS id,
         max(ts) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM txt
)
SELECT topic, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid,
       CAST(count(DISTINCT id) FILTER (WHERE ok) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE ok) - count(DISTINCT id) FILTER (WHERE ok) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE ts < prior) AS BIGINT) AS out_of_order,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM flagged GROUP BY topic
