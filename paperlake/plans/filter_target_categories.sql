-- Raw rows with a whitespace token equal to a target; matched targets in row order, no repeats.
WITH toks AS (
  SELECT id, categories,
         list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                     lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC')) AS hits
  FROM raw_papers
)
SELECT id, categories, list_distinct_ordered AS matched
FROM (
  SELECT id, categories,
         list_filter(hits, lambda t, i: list_position(hits, t) = i) AS list_distinct_ordered
  FROM toks
)
WHERE len(list_distinct_ordered) > 0
