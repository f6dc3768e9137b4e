-- Title-to-own-abstract retrieval with the TF-IDF weights: rank = 1 + abstracts scoring higher, or equal
-- with a smaller id (pairs without a common term score 0 and still count); metrics over all papers.
WITH parsed AS (
  SELECT *,
         coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                  try_strptime(update_date, '%Y-%m-%d')) AS sub_ts
  FROM raw_papers
), curated AS (
SELECT id,
       replace(regexp_replace(coalesce(title, ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS title,
       authors, categories,
       replace(regexp_replace(coalesce(abstract, ''), '^\s+|\s+$', '', 'g'), chr(10), ' ') AS abstract,
       CAST(sub_ts AS DATE) AS submitted,
       update_date
FROM parsed
WHERE len(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                      lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
  AND sub_ts >= TIMESTAMP '2021-07-01 00:00:00'
), base AS (
  SELECT id, title, authors, categories, abstract, submitted, update_date, 'base' AS origin
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY try_strptime(update_date, '%Y-%m-%d') DESC NULLS LAST, title DESC NULLS LAST,
                   abstract DESC NULLS LAST, authors DESC NULLS LAST, categories DESC NULLS LAST,
                   submitted DESC NULLS LAST, update_date DESC NULLS LAST) AS rn
        FROM curated)
  WHERE rn = 1
), tokens AS (
  SELECT id, 'abstract' AS field, unnest(regexp_extract_all(lower(abstract), '[\p{L}\p{N}_]{2,}')) AS term FROM base
  UNION ALL
  SELECT id, 'title' AS field, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS term FROM base
), counts AS (
  SELECT id, field, term, count(*) AS n FROM tokens GROUP BY ALL
), vocab AS (
  SELECT term, ln((1 + (SELECT count(*) FROM base)) / (1 + count(*))) + 1 AS idf
  FROM counts WHERE field = 'abstract' GROUP BY term
  ORDER BY sum(n) DESC, term LIMIT 50000
), raw AS (
  SELECT c.id, c.field, c.term, c.n * v.idf AS w FROM counts c JOIN vocab v USING (term)
), w AS (
  SELECT id, field, term, w / sqrt(sum(w * w) OVER (PARTITION BY id, field)) AS weight
  FROM raw
), pairs AS (
  SELECT t.id AS q, a.id AS x, round(sum(t.weight * a.weight), 6) AS score
  FROM w t JOIN w a ON t.term = a.term
  WHERE t.field = 'title' AND a.field = 'abstract'
  GROUP BY t.id, a.id
), papers AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS lower_ids FROM base
), own AS (
  SELECT p.id AS q, p.lower_ids, coalesce(pr.score, 0) AS s
  FROM papers p LEFT JOIN pairs pr ON pr.q = p.id AND pr.x = p.id
), ahead AS (
  SELECT o.q, o.s, o.lower_ids,
         count(pr.x) FILTER (WHERE pr.x <> o.q AND (pr.score > o.s OR (pr.score = o.s AND pr.x < o.q))) AS common_ahead,
         count(pr.x) FILTER (WHERE pr.x <> o.q AND pr.x < o.q) AS common_lower
  FROM own o LEFT JOIN pairs pr ON pr.q = o.q
  GROUP BY o.q, o.s, o.lower_ids
), ranks AS (
  SELECT q, 1 + common_ahead + CASE WHEN s = 0 THEN lower_ids - common_lower ELSE 0 END AS r FROM ahead
)
SELECT CAST(count(*) AS BIGINT) AS queries, CAST((SELECT count(*) FROM vocab) AS BIGINT) AS terms,
       avg(1.0 / r) AS mrr, avg(CASE WHEN r <= 1 THEN 1.0 ELSE 0.0 END) AS recall_1,
       avg(CASE WHEN r <= 10 THEN 1.0 ELSE 0.0 END) AS recall_10,
       avg(CASE WHEN r <= 10 THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg_10
FROM ranks
