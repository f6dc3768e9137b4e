-- Submission time per raw row: first version's RFC 2822 time, else update_date midnight (UTC).
WITH parsed AS (
  SELECT id,
         try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'),
                      '%d %b %Y %H:%M:%S %z') AS v,
         try_strptime(update_date, '%Y-%m-%d') AS u
  FROM raw_papers
)
SELECT id,
       coalesce(timezone('UTC', v), u) AS submitted,
       CASE WHEN v IS NOT NULL THEN 'version' WHEN u IS NOT NULL THEN 'update_date' END AS source
FROM parsed
