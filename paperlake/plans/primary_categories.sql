-- First own target category of each id's latest raw row, else 'other'.
WITH cats AS (
  SELECT id, regexp_extract_all(coalesce(categories, ''), '\S+') AS cats, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY try_strptime(update_date, '%Y-%m-%d') DESC NULLS LAST,
                                 title DESC NULLS LAST, abstract DESC NULLS LAST) AS rn
    FROM raw_papers) WHERE rn = 1
)
SELECT id, coalesce(list_filter(cats, lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))[1], 'other') AS primary
FROM cats
