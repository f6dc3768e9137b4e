-- Resolved authors with distinct papers, first name by (id, pos), profile fields and the flag.
WITH lists AS (
  SELECT id, arg_min(authors, (-len(authors), authors)) AS authors FROM paper_authors GROUP BY id
), edges AS (
  SELECT id, CAST(p AS INTEGER) AS pos, a.author_id AS author_id, a.name AS name FROM (
    SELECT id, unnest(authors) AS a, unnest(range(1, len(authors) + 1)) AS p FROM lists
  ) WHERE a.author_id IS NOT NULL AND a.author_id <> ''
), authors AS (
  SELECT author_id, CAST(count(DISTINCT id) AS BIGINT) AS papers, arg_min(name, (id, pos)) AS name
  FROM edges GROUP BY author_id
)
SELECT a.author_id, a.name, a.papers, p.affiliations, p.h_index,
       coalesce(len(list_filter(['technion', 'weizmann', 'tel aviv university', 'hebrew university', 'bar-ilan', 'bar ilan', 'ben-gurion', 'ben gurion', 'university of haifa', 'reichman', 'idc herzliya', 'ariel university', 'open university of israel', 'israel institute of technology'], lambda n: contains(lower(array_to_string(p.affiliations, ' ')), n))) > 0, false) AS confirmed
FROM authors a LEFT JOIN author_profiles p USING (author_id)
