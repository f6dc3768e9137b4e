-- Each paper against all others of a target category submitted within 90 days of it: the part with fewer citations, equal ones counting half.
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
), counts AS (
  SELECT id, arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citations
  FROM citation_lookups GROUP BY id
), listed AS (
  SELECT DISTINCT b.id, t.category, b.submitted, c.citations
  FROM base b JOIN counts c ON c.id = b.id AND c.citations IS NOT NULL,
       unnest(regexp_extract_all(coalesce(b.categories, ''), '\S+')) AS t(category)
  WHERE t.category IN ('math.PR', 'math.ST', 'math.CO', 'math.OC')
)
SELECT p.id, p.category, p.submitted, p.citations, count(o.id) AS peers,
       CASE WHEN count(o.id) > 0 THEN sum(CASE WHEN o.citations < p.citations THEN 1.0 WHEN o.citations = p.citations THEN 0.5 ELSE 0 END) / count(o.id) END AS share
FROM listed p LEFT JOIN listed o
  ON o.category = p.category AND o.id <> p.id AND abs(date_diff('day', o.submitted, p.submitted)) <= 90
GROUP BY p.id, p.category, p.submitted, p.citations
