-- One prompt per question with hits: its five nearest eligible papers as numbered sources (title, authors,
-- categories, submission date, abstract), then the instruction to answer from these sources only.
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
), qs AS (
  SELECT query_id, question AS doc, since FROM questions
  WHERE question IS NOT NULL AND regexp_replace(question, '[\s\p{Z}\x{85}]+', '', 'g') <> ''
), qtok AS (
  SELECT query_id AS k, unnest(regexp_extract_all(lower(doc), '[\p{L}\p{N}_]+')) AS t FROM qs
), qslots AS (
  SELECT k, CAST(('0x' || substr(md5(t), 1, 8))::UBIGINT % 64 AS INTEGER) AS slot,
         CASE WHEN ('0x' || substr(md5(t), 9, 8))::UBIGINT % 2 = 0 THEN 1.0 ELSE -1.0 END AS sgn
  FROM qtok
), qsummed AS (
  SELECT k, slot, sum(sgn) AS v FROM qslots GROUP BY k, slot
), qnorms AS (
  SELECT k, sqrt(sum(v * v)) AS n FROM qsummed GROUP BY k
), qgrid AS (
  SELECT s.query_id AS k, g.i FROM qs s CROSS JOIN (SELECT unnest(range(64)) AS i) g
), qvectors AS (
  SELECT g.k, list(CAST(CASE WHEN coalesce(n.n, 0) > 0 THEN coalesce(s.v, 0) / n.n ELSE 0 END AS FLOAT) ORDER BY g.i)
           AS embedding
  FROM qgrid g LEFT JOIN qsummed s ON s.k = g.k AND s.slot = g.i LEFT JOIN qnorms n ON n.k = g.k
  GROUP BY g.k
), scored AS (
  SELECT q.k AS query_id, p.k AS id,
         round(list_dot_product(q.embedding::DOUBLE[], p.embedding::DOUBLE[]), 6) AS score
  FROM qvectors q JOIN qs s ON s.query_id = q.k CROSS JOIN vectors p JOIN base b ON b.id = p.k
  WHERE s.since IS NULL OR b.submitted >= s.since
), hits AS (
  SELECT query_id, CAST(rn AS INTEGER) AS rank, id FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rn FROM scored
  ) WHERE rn <= 5
), blocks AS (
  SELECT h.query_id, h.rank, h.id,
         printf('[%d] ', h.rank) || coalesce(b.title, '') || chr(10)
         || 'Authors: ' || coalesce(b.authors, '') || chr(10)
         || 'Categories: ' || array_to_string(regexp_extract_all(coalesce(b.categories, ''), '\S+'), ' ') || chr(10)
         || 'Submitted: ' || coalesce(strftime(b.submitted, '%Y-%m-%d'), 'unknown') || chr(10)
         || 'Abstract: ' || coalesce(b.abstract, '') AS block
  FROM hits h JOIN base b ON b.id = h.id
), grouped AS (
  SELECT query_id, list(id ORDER BY rank) AS source_ids,
         string_agg(block, chr(10) || chr(10) ORDER BY rank) AS sources
  FROM blocks GROUP BY query_id
)
SELECT g.query_id, g.source_ids,
       'Question: ' || q.question || chr(10) || chr(10) || 'Sources:' || chr(10) || chr(10) || g.sources
       || chr(10) || chr(10) || 'Answer the question using only these sources and cite them by their numbers, '
       || 'for example [1]. If the sources do not answer it, say so.' AS prompt
FROM grouped g JOIN questions q ON q.query_id = g.query_id
