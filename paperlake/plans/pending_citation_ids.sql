-- Curated ids never looked up, or whose every lookup failed.
WITH parsed AS (
  SELECT id, categories,
         coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                  try_strptime(update_date, '%Y-%m-%d')) AS sub_ts
  FROM raw_papers
), ids AS (
  SELECT DISTINCT id FROM parsed
  WHERE len(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                        lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
    AND sub_ts >= TIMESTAMP '2021-07-01 00:00:00'
), per AS (
  SELECT id, count(*) AS n, count(*) FILTER (WHERE status = 'failed') AS f FROM citation_lookups GROUP BY id
)
SELECT id, CASE WHEN n IS NULL THEN 'never' ELSE 'failed' END AS reason, CAST(coalesce(f, 0) AS BIGINT) AS failures
FROM ids LEFT JOIN per USING (id)
WHERE n IS NULL OR n = f
