-- KPI papers with date, year, distinct category tokens in order, and lower-cased search text.
WITH txt AS (
  SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
), dec AS (
  SELECT seq, topic, ts, t FROM txt
  WHERE CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
             THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
), firsts AS (
  SELECT t->>'$.id' AS id, arg_min(t, seq) AS t FROM dec WHERE topic = 'replay' GROUP BY 1
), kpi AS (
  SELECT id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
         t->>'$.abstract' AS abstract, try_strptime(t->>'$.submitted', '%Y-%m-%d')::DATE AS date
  FROM firsts
  WHERE try_strptime(t->>'$.submitted', '%Y-%m-%d') IS NOT NULL
    AND len(list_filter(regexp_extract_all(coalesce(t->>'$.categories', ''), '\S+'),
                        lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
), state AS (
  SELECT id, arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citation_count
  FROM citation_lookups GROUP BY id
)
SELECT id, date, CAST(year(date) AS INTEGER) AS year,
       list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                   lambda x, i: list_position(regexp_extract_all(coalesce(categories, ''), '\S+'), x) = i) AS category_list,
       lower(coalesce(title, '') || ' ' || coalesce(abstract, '')) AS text
FROM kpi
