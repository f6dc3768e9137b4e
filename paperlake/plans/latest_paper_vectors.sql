-- Current vector per (id, field) and the number of stored versions.
SELECT id, field, arg_max(embedding, indexed_at) AS embedding, max(indexed_at) AS indexed_at,
       CAST(count(*) AS BIGINT) AS versions
FROM paper_vectors GROUP BY id, field
