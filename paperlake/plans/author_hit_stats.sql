-- Per interest query and author: distinct hit papers, their summed citation counts (missing as 0), and the
-- name on the first row by (hit rank, position).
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
  SELECT query_id, list_aggregate(interests, 'string_agg', ' and ') AS doc FROM questions
  WHERE len(list_filter(interests, lambda x: regexp_replace(x, '[\s\p{Z}\x{85}]+', '', 'g') <> '')) > 0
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
  FROM qvectors q CROSS JOIN vectors p
), hits AS (
  SELECT query_id, CAST(rn AS INTEGER) AS hit_rank, id FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rn FROM scored
  ) WHERE rn <= 50
), lists AS (
  SELECT id, arg_min(authors, (-len(authors), authors)) AS authors FROM paper_authors GROUP BY id
), edges AS (
  SELECT id, CAST(p AS INTEGER) AS pos, a.author_id AS author_id, a.name AS name FROM (
    SELECT id, unnest(authors) AS a, unnest(range(1, len(authors) + 1)) AS p FROM lists
  ) WHERE a.author_id IS NOT NULL AND a.author_id <> ''
), hit_rows AS (
  SELECT h.query_id, h.hit_rank, h.id, e.pos, e.author_id, e.name FROM hits h JOIN edges e ON e.id = h.id
), state AS (
  SELECT id, arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citation_count
  FROM citation_lookups GROUP BY id
), per_paper AS (
  SELECT r.query_id, r.author_id, r.id, min(r.hit_rank * 1000 + r.pos) AS k,
         arg_min(r.name, r.hit_rank * 1000 + r.pos) AS name
  FROM hit_rows r GROUP BY r.query_id, r.author_id, r.id
), stats AS (
  SELECT p.query_id, p.author_id, arg_min(p.name, p.k) AS name, CAST(count(*) AS BIGINT) AS paper_count,
         CAST(sum(coalesce(s.citation_count, 0)) AS BIGINT) AS citations, CAST(min(p.k) AS BIGINT) AS first_seen
  FROM per_paper p LEFT JOIN state s ON s.id = p.id GROUP BY p.query_id, p.author_id
)
SELECT query_id, author_id, name, paper_count, citations, first_seen FROM stats
