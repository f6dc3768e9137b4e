-- One row per id from the curated corpus (latest valid update date, then the greatest text and row)
-- and the first valid live message per id; live rows replace base rows with the same id.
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
), txt AS (
  SELECT seq, topic, try(decode(value)) AS t FROM paper_messages
), dec AS (
  SELECT seq, t FROM txt
  WHERE topic = 'live'
    AND CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
             THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
), live AS (
  SELECT t->>'$.id' AS id, t->>'$.title' AS title, t->>'$.authors' AS authors,
         t->>'$.categories' AS categories, t->>'$.abstract' AS abstract,
         CAST(try_strptime(t->>'$.submitted', '%Y-%m-%d') AS DATE) AS submitted,
         t->>'$.update_date' AS update_date, 'live' AS origin
  FROM (SELECT t->>'$.id' AS id, arg_min(t, seq) AS t FROM dec GROUP BY 1)
)
SELECT * FROM base WHERE id NOT IN (SELECT id FROM live)
UNION ALL
SELECT * FROM live
