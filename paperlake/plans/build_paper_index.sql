-- The search index: latest curated row per id, whitespace category tokens, dates, and the 64-dimension
-- hashing embedding of 'title. abstract' (md5 bucket and sign per lower-cased word token, L2-normalised).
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
), docs AS (
  SELECT id, coalesce(title, '') || '. ' || coalesce(abstract, '') AS doc FROM base
), tok AS (
  SELECT id AS k, unnest(regexp_extract_all(lower(doc), '[\p{L}\p{N}_]+')) AS t FROM docs
), slots AS (
  SELECT k, CAST(('0x' || substr(md5(t), 1, 8))::UBIGINT % 64 AS INTEGER) AS slot,
         CASE WHEN ('0x' || substr(md5(t), 9, 8))::UBIGINT % 2 = 0 THEN 1.0 ELSE -1.0 END AS sgn
  FROM tok
), summed AS (
  SELECT k, slot, sum(sgn) AS v FROM slots GROUP BY k, slot
), norms AS (
  SELECT k, sqrt(sum(v * v)) AS n FROM summed GROUP BY k
), grid AS (
  SELECT s.id AS k, g.i FROM docs s CROSS JOIN (SELECT unnest(range(64)) AS i) g
), vectors AS (
  SELECT g.k, list(CAST(CASE WHEN coalesce(n.n, 0) > 0 THEN coalesce(s.v, 0) / n.n ELSE 0 END AS FLOAT) ORDER BY g.i)
           AS embedding
  FROM grid g LEFT JOIN summed s ON s.k = g.k AND s.slot = g.i LEFT JOIN norms n ON n.k = g.k
  GROUP BY g.k
)
SELECT b.id, b.title, b.authors, regexp_extract_all(coalesce(b.categories, ''), '\S+') AS categories, b.abstract,
       b.submitted, CAST(try_strptime(b.update_date, '%Y-%m-%d') AS DATE) AS update_date,
       CAST(year(b.submitted) AS INTEGER) AS year, v.embedding
FROM base b JOIN vectors v ON v.k = b.id
