-- The three trend reports of the full target selection as one long table: category-year counts, top
-- authors and keyword trends.
WITH category_year AS (
  WITH txt AS (
    SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
  ), dec AS (
    SELECT seq, topic, ts, t FROM txt
    WHERE CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
               THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
  ), firsts AS (
    SELECT t->>'$.id' AS id, arg_min(t, seq) AS t FROM dec WHERE topic = 'replay' GROUP BY 1
  ), kpi AS (
    SELECT id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
           t->>'$.abstract' AS abstract, try_strptime(t->>'$.submitted', '%Y-%m-%d')::DATE AS date
    FROM firsts
    WHERE try_strptime(t->>'$.submitted', '%Y-%m-%d') IS NOT NULL
      AND len(list_filter(regexp_extract_all(coalesce(t->>'$.categories', ''), '\S+'),
                          lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
  ), state AS (
    SELECT id, arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citation_count
    FROM citation_lookups GROUP BY id
  )
  SELECT c AS category, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT date, unnest(list_distinct(list_filter(regexp_extract_all(coalesce(categories, ''), '\S+'),
                          lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC')))) AS c FROM kpi)
  GROUP BY 1, 2
), authors AS (
  WITH txt AS (
    SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
  ), dec AS (
    SELECT seq, topic, ts, t FROM txt
    WHERE CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
               THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
  ), firsts AS (
    SELECT t->>'$.id' AS id, arg_min(t, seq) AS t FROM dec WHERE topic = 'replay' GROUP BY 1
  ), kpi AS (
    SELECT id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
           t->>'$.abstract' AS abstract, try_strptime(t->>'$.submitted', '%Y-%m-%d')::DATE AS date
    FROM firsts
    WHERE try_strptime(t->>'$.submitted', '%Y-%m-%d') IS NOT NULL
      AND len(list_filter(regexp_extract_all(coalesce(t->>'$.categories', ''), '\S+'),
                          lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
  ), pieces AS (
    SELECT regexp_replace(p, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS author
    FROM (SELECT unnest(regexp_split_to_array(authors, ',[\s\x{0B}\x{85}\p{Z}]*|[\s\x{0B}\x{85}\p{Z}]+and[\s\x{0B}\x{85}\p{Z}]+')) AS p FROM kpi WHERE authors IS NOT NULL)
  ), counts AS (
    SELECT author, count(*) AS n FROM pieces WHERE author <> '' GROUP BY author
  ), top AS (
    SELECT author, n FROM counts ORDER BY n DESC, author LIMIT 20
  ), letters AS (
    -- Letter commands, when no letter follows: \aa \AA \ae \AE \ss \o \O \l \L \i.
    SELECT n,
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(author,
        '\\aa(\{\})?([^A-Za-z]|$)', 'å\2', 'g'),
        '\\AA(\{\})?([^A-Za-z]|$)', 'Å\2', 'g'),
        '\\ae(\{\})?([^A-Za-z]|$)', 'æ\2', 'g'),
        '\\AE(\{\})?([^A-Za-z]|$)', 'Æ\2', 'g'),
        '\\ss(\{\})?([^A-Za-z]|$)', 'ß\2', 'g'),
        '\\o(\{\})?([^A-Za-z]|$)', 'ø\2', 'g'),
        '\\O(\{\})?([^A-Za-z]|$)', 'Ø\2', 'g'),
        '\\l(\{\})?([^A-Za-z]|$)', 'ł\2', 'g'),
        '\\L(\{\})?([^A-Za-z]|$)', 'Ł\2', 'g'),
        '\\i(\{\})?([^A-Za-z]|$)', 'ı\2', 'g') AS author
    FROM top
  ), symbol_accents AS (
    -- Accents written as a symbol, on the next letter or a braced letter: grave, acute, circumflex, tilde,
    -- macron, dot above, diaeresis, as combining characters.
    SELECT n,
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(author,
        '\\`\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(768), 'g'),
        '\\''\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(769), 'g'),
        '\\\^\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(770), 'g'),
        '\\~\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(771), 'g'),
        '\\=\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(772), 'g'),
        '\\\.\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(775), 'g'),
        '\\"\s*(?:\{\s*(\pL)\s*\}|(\pL))', '\1\2' || chr(776), 'g') AS author
    FROM letters
  ), word_accents AS (
    -- Accents written as a letter, on a braced letter or after a space: breve, double acute, caron, cedilla, ogonek.
    SELECT n,
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(author,
        '\\u(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(774), 'g'),
        '\\H(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(779), 'g'),
        '\\v(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(780), 'g'),
        '\\c(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(807), 'g'),
        '\\k(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(808), 'g') AS author
    FROM symbol_accents
  )
  SELECT nfc_normalize(replace(replace(author, '{', ''), '}', '')) AS author, CAST(n AS BIGINT) AS count
  FROM word_accents
), trends AS (
  WITH txt AS (
    SELECT seq, topic, ts, try(decode(value)) AS t FROM paper_messages
  ), dec AS (
    SELECT seq, topic, ts, t FROM txt
    WHERE CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
               THEN json_type(t, '$.id') = 'VARCHAR' AND length(t->>'$.id') > 0 ELSE false END
  ), firsts AS (
    SELECT t->>'$.id' AS id, arg_min(t, seq) AS t FROM dec WHERE topic = 'replay' GROUP BY 1
  ), kpi AS (
    SELECT id, t->>'$.title' AS title, t->>'$.authors' AS authors, t->>'$.categories' AS categories,
           t->>'$.abstract' AS abstract, try_strptime(t->>'$.submitted', '%Y-%m-%d')::DATE AS date
    FROM firsts
    WHERE try_strptime(t->>'$.submitted', '%Y-%m-%d') IS NOT NULL
      AND len(list_filter(regexp_extract_all(coalesce(t->>'$.categories', ''), '\S+'),
                          lambda x: x IN ('math.PR', 'math.ST', 'math.CO', 'math.OC'))) > 0
  ), state AS (
    SELECT id, arg_max(citation_count, (fetched_at, citation_count)) FILTER (WHERE status = 'ok') AS citation_count
    FROM citation_lookups GROUP BY id
  ), tags AS (
    SELECT id, k AS keyword, CAST(year(date) AS INTEGER) AS year
    FROM kpi, (SELECT unnest(['Markov chain', 'martingale', 'branching process', 'random walk', 'random graph',
                              'graph coloring', 'hypothesis testing', 'linear programming', 'convex optimization']) AS k) kw
    WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(abstract, '')), lower(k))
  ), agg AS (
    SELECT keyword, year, count(*) AS paper_count, sum(citation_count) AS s, count(citation_count) AS n
    FROM tags LEFT JOIN state USING (id) GROUP BY 1, 2
  ), q AS (
    SELECT *, (s * 100) // n AS qq, (s * 100) - ((s * 100) // n) * n AS rr FROM agg
  )
  SELECT keyword, year, CAST(paper_count AS BIGINT) AS paper_count,
         CASE WHEN n > 0 THEN CAST(CASE WHEN 2 * rr > n THEN qq + 1
                                        WHEN 2 * rr = n AND qq % 2 = 1 THEN qq + 1
                                        ELSE qq END AS DOUBLE) / 100.0 END AS avg_citations,
         paper_count >= 5 AS reliable
  FROM q
)
SELECT 'category_year_counts' AS report, category AS label, year, count, CAST(NULL AS DOUBLE) AS avg_citations,
       CAST(NULL AS BOOLEAN) AS reliable
FROM category_year
UNION ALL
SELECT 'top_authors', author, CAST(NULL AS INTEGER), count, NULL, NULL FROM authors
UNION ALL
SELECT 'keyword_trends', keyword, year, paper_count, avg_citations, reliable FROM trends
