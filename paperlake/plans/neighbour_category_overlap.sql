-- Mean share of each paper's 10 nearest others that share a category, divided by 10 always.
WITH latest AS (
  SELECT id, field, arg_max(embedding, indexed_at) AS embedding FROM paper_vectors GROUP BY id, field
), a AS (SELECT id, embedding FROM latest WHERE field = 'abstract'), pairs AS (
  SELECT p.id, q.id AS neighbour_id,
         round(list_dot_product(p.embedding::DOUBLE[], q.embedding::DOUBLE[]), 6) AS score
  FROM a p JOIN a q ON p.id <> q.id
), nn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbour_id) AS rn FROM pairs)
  WHERE rn <= 10
), cats AS (
  SELECT id, regexp_extract_all(coalesce(categories, ''), '\S+') AS cats, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY try_strptime(update_date, '%Y-%m-%d') DESC NULLS LAST,
                                 title DESC NULLS LAST, abstract DESC NULLS LAST) AS rn
    FROM raw_papers) WHERE rn = 1
), hits AS (
  SELECT nn.id, count(*) FILTER (WHERE coalesce(len(list_intersect(c1.cats, c2.cats)) > 0, false)) AS h
  FROM nn LEFT JOIN cats c1 ON c1.id = nn.id LEFT JOIN cats c2 ON c2.id = nn.neighbour_id
  GROUP BY nn.id
)
SELECT 10 AS k, CAST(count(*) AS BIGINT) AS papers, avg(coalesce(h, 0) / 10.0) AS overlap
FROM a LEFT JOIN hits USING (id)
