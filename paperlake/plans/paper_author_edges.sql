-- One row per resolved author of each paper's chosen list (longest, then smallest).
WITH lists AS (
  SELECT id, arg_min(authors, (-len(authors), authors)) AS authors FROM paper_authors GROUP BY id
), edges AS (
  SELECT id, CAST(p AS INTEGER) AS pos, a.author_id AS author_id, a.name AS name FROM (
    SELECT id, unnest(authors) AS a, unnest(range(1, len(authors) + 1)) AS p FROM lists
  ) WHERE a.author_id IS NOT NULL AND a.author_id <> ''
)
SELECT id, pos, author_id, name FROM edges
