-- Curated rows: a target category token, submitted since 2021-07-01 UTC, cleaned title and abstract.
WITH parsed AS (
  SELECT *,
         coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                  try_strptime(update_date, '%Y-%m-%d')) AS sub_ts
  FROM raw_papers
)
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
