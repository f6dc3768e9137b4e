-- Brute force: rank of each paper's own abstract among all abstracts for its title vector.
WITH latest AS (
  SELECT id, field, arg_max(embedding, indexed_at) AS embedding FROM paper_vectors GROUP BY id, field
), a AS (SELECT id, embedding FROM latest WHERE field = 'abstract'), t AS (
  SELECT id, embedding FROM latest WHERE field = 'title' AND id IN (SELECT id FROM a)
), s AS (
  SELECT t.id, a.id AS aid, round(list_dot_product(t.embedding::DOUBLE[], a.embedding::DOUBLE[]), 6) AS score
  FROM t, a
), own AS (SELECT id, score FROM s WHERE id = aid), ranks AS (
  SELECT own.id,
         CAST(1 + count(*) FILTER (WHERE s.aid <> own.id AND (s.score > own.score OR (s.score = own.score AND s.aid < own.id))) AS BIGINT) AS rank,
         own.score
  FROM own JOIN s ON s.id = own.id GROUP BY own.id, own.score
)
SELECT id, rank, score FROM ranks
