-- Per keyword and year: tagged papers, mean non-null citations rounded half-even to 2 decimals, reliability.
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
), tags AS (
  SELECT id, k AS keyword, CAST(year(date) AS INTEGER) AS year
  FROM kpi, (SELECT unnest(['Markov chain', 'martingale', 'branching process', 'random walk', 'random graph',
                            'graph coloring', 'hypothesis testing', 'linear programming', 'convex optimization']) AS k) kw
  WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(abstract, '')), lower(k))
), agg AS (
  SELECT keyword, year, count(*) AS paper_count, sum(citation_count) AS s, count(citation_count) AS n
  FROM tags LEFT JOIN state USING (id) GROUP BY 1, 2
), q AS (
  SELECT *, (s * 100) // n AS qq, (s * 100) - ((s * 100) // n) * n AS rr FROM agg
)
SELECT keyword, year, CAST(paper_count AS BIGINT) AS paper_count,
       CASE WHEN n > 0 THEN CAST(CASE WHEN 2 * rr > n THEN qq + 1
                                      WHEN 2 * rr = n AND qq % 2 = 1 THEN qq + 1
                                      ELSE qq END AS DOUBLE) / 100.0 END AS avg_citations,
       paper_count >= 5 AS reliable
FROM q
