-- TF-IDF weights: vocabulary and idf fitted on the abstracts of the latest curated rows, applied to
-- abstracts and titles, each vector L2-normalised.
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
)
SELECT id, field, term, w / sqrt(sum(w * w) OVER (PARTITION BY id, field)) AS weight
FROM raw
