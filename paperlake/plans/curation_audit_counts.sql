-- Audit counts of one curation run with the default parameters.
WITH parsed AS (
  SELECT id,
         len(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                         lambda t: t IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0 AS in_t,
         coalesce(timezone('UTC', try_strptime(regexp_replace(regexp_replace(trim(versions[1].created), '^\s*[A-Za-z]+,\s*', ''),
                                     '\s+(GMT|UTC|UT|Z)\s*$', ' +0000'), '%d %b %Y %H:%M:%S %z')),
                  try_strptime(update_date, '%Y-%m-%d')) AS sub_ts
  FROM raw_papers
)
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE in_t) AS BIGINT) AS in_targets,
       CAST(count(*) FILTER (WHERE in_t AND sub_ts IS NULL) AS BIGINT) AS no_date,
       CAST(count(*) FILTER (WHERE in_t AND sub_ts < TIMESTAMP '2021-07-01 00:00:00') AS BIGINT) AS too_old,
       CAST(count(*) FILTER (WHERE in_t AND sub_ts >= TIMESTAMP '2021-07-01 00:00:00') AS BIGINT) AS kept,
       CAST(count(DISTINCT id) FILTER (WHERE in_t AND sub_ts >= TIMESTAMP '2021-07-01 00:00:00') AS BIGINT) AS distinct_kept_ids
FROM parsed
