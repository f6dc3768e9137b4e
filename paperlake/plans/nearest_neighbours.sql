-- Brute force: every other paper scored by rounded dot product, best 10 by score then id.
WITH latest AS (
  SELECT id, field, arg_max(embedding, indexed_at) AS embedding FROM paper_vectors GROUP BY id, field
), a AS (SELECT id, embedding FROM latest WHERE field = 'abstract'), pairs AS (
  SELECT p.id, q.id AS neighbour_id,
         round(list_dot_product(p.embedding::DOUBLE[], q.embedding::DOUBLE[]), 6) AS score
  FROM a p JOIN a q ON p.id <> q.id
)
SELECT id, CAST(rn AS INTEGER) AS rank, neighbour_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbour_id) AS rn FROM pairs
) WHERE rn <= 10
