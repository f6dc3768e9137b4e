-- Per target category: midnight of the latest curated submission date and that day's greatest id.
WITH cur AS (
  SELECT id, categories, CAST(sub_ts AS DATE) AS submitted FROM (
    SELECT id, categories,
           coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                       '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                    try_strptime(update_date, '%Y-%m-%d')) AS sub_ts
    FROM raw_papers)
  WHERE len(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                        lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
    AND sub_ts >= TIMESTAMP '2021-07-01 00:00:00'
), corpus AS (
  SELECT category, CAST(max(submitted) AS TIMESTAMP) AS high_water, arg_max(id, (submitted, id)) AS latest_id
  FROM (SELECT id, submitted, unnest(list_distinct(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                        lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC')))) AS category FROM cur)
  GROUP BY category
), state AS (
  SELECT category, max(high_water) AS high_water, max(saved_at) AS saved_at
  FROM poll_state WHERE high_water IS NOT NULL GROUP BY category
)
SELECT category, high_water, latest_id FROM corpus
