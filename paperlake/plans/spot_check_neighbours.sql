-- Five abstract ids chosen by the md5 of '42:' || id, each with its 3 nearest other papers by rounded
-- dot product (ties by id) and the neighbour's title from its latest raw row.
WITH latest AS (
  SELECT id, field, arg_max(embedding, indexed_at) AS embedding FROM paper_vectors GROUP BY id, field
), a AS (
  SELECT id, embedding FROM latest WHERE field = 'abstract'
), probes AS (
  SELECT id FROM a ORDER BY md5('42:' || id), id LIMIT 5
), pairs AS (
  SELECT p.id, q.id AS neighbour_id,
         round(list_dot_product(p.embedding::DOUBLE[], q.embedding::DOUBLE[]), 6) AS score
  FROM probes pr JOIN a p ON p.id = pr.id JOIN a q ON p.id <> q.id
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbour_id) AS rn FROM pairs
  ) WHERE rn <= 3
), titles AS (
  SELECT id, title FROM (
    SELECT id, title, row_number() OVER (
             PARTITION BY id
             ORDER BY try_strptime(update_date, '%Y-%m-%d') DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM raw_papers
  ) WHERE rn = 1
)
SELECT r.id, CAST(r.rn AS INTEGER) AS rank, r.neighbour_id, r.score, t.title AS neighbour_title
FROM ranked r LEFT JOIN titles t ON t.id = r.neighbour_id
