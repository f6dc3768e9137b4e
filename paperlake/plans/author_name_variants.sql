-- Author spellings of the raw dump grouped by their decoded form (LaTeX escapes to Unicode), with the sorted
-- spellings and the number of distinct papers per decoded name.
WITH pieces AS (
  SELECT id, regexp_replace(p, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS spelling
  FROM (SELECT id, unnest(regexp_split_to_array(authors, ',[\s\x{0B}\x{85}\p{Z}]*|[\s\x{0B}\x{85}\p{Z}]+and[\s\x{0B}\x{85}\p{Z}]+')) AS p
        FROM raw_papers WHERE authors IS NOT NULL)
), spellings AS (
  SELECT DISTINCT spelling, spelling AS author FROM pieces WHERE spelling <> ''
), letters AS (
  -- Letter commands, when no letter follows: \aa \AA \ae \AE \ss \o \O \l \L \i.
  SELECT spelling,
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
  FROM spellings
), symbol_accents AS (
  -- Accents written as a symbol, on the next letter or a braced letter: grave, acute, circumflex, tilde,
  -- macron, dot above, diaeresis, as combining characters.
  SELECT spelling,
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
  SELECT spelling,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(author,
      '\\u(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(774), 'g'),
      '\\H(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(779), 'g'),
      '\\v(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(780), 'g'),
      '\\c(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(807), 'g'),
      '\\k(?:\s*\{\s*(\pL)\s*\}|\s+(\pL))', '\1\2' || chr(808), 'g') AS author
  FROM symbol_accents
), names AS (
  SELECT spelling, nfc_normalize(replace(replace(author, '{', ''), '}', '')) AS name FROM word_accents
)
SELECT n.name, list_sort(list(DISTINCT n.spelling)) AS spellings, CAST(count(DISTINCT p.id) AS BIGINT) AS papers
FROM pieces p JOIN names n ON n.spelling = p.spelling
GROUP BY n.name
