-- One row per looked-up id: status precedence ok > not_found > failed, latest ok count.
SELECT id,
       CASE WHEN count(*) FILTER (WHERE status = 'ok') > 0 THEN 'ok'
            WHEN count(*) FILTER (WHERE status = 'not_found') > 0 THEN 'not_found'
            ELSE 'failed' END AS status,
       arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citation_count,
       CAST(count(*) AS BIGINT) AS attempts,
       max(fetched_at) AS last_fetched_at
FROM citation_lookups
GROUP BY id
