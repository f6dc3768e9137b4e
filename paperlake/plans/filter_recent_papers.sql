-- Raw rows submitted on or after 2021-07-01 00:00 UTC (as_of 2024-07-01 minus 3 years).
WITH parsed AS (
  SELECT id,
         coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                  try_strptime(update_date, '%Y-%m-%d')) AS submitted
  FROM raw_papers
)
SELECT id, submitted FROM parsed WHERE submitted >= TIMESTAMP '2021-07-01 00:00:00'
