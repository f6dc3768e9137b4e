"""Column expressions for cleaning and tokenising text fields.

All of these stay inside the JVM, so they run in whole-stage code generation
or as vectorised higher-order functions, never as Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, as Python's str.split()/str.strip() understand it.
_WS_EDGES = r"(?U)^\s+|\s+$"

# Author list separators: a comma with optional whitespace, or "and" surrounded by whitespace.
AUTHOR_SEPARATOR = r"(?U),\s*|\s+and\s+"

# A \cite-family command with an optional [..] argument; group 1 is the key list.
CITE_PATTERN = r"\\cite[a-zA-Z]*(?:\[[^\]]*\])?\{([^}]+)\}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing (Unicode) whitespace."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def clean_text(c) -> Column:
    """Null to empty, strip surrounding whitespace, then each newline to one space.

    Inner runs of spaces are kept, so "a\\n  b" becomes "a   b".
    """
    return F.regexp_replace(strip_ws(F.coalesce(_col(c), F.lit(""))), "\n", " ")


def collapse_ws(c) -> Column:
    """Every whitespace run to one space, then stripped."""
    return strip_ws(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def whitespace_tokens(c) -> Column:
    """Whitespace-separated tokens in order; null or empty input gives []."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(r"(?U)\S+"), 0)


def category_list(c) -> Column:
    """Whitespace tokens with repeats removed, first occurrence order kept."""
    return F.array_distinct(whitespace_tokens(c))


def matched_targets(c, targets) -> Column:
    """Targets named by the row's tokens, in row order, without repeats."""
    wanted = F.array(*[F.lit(t) for t in targets])
    return F.array_distinct(F.filter(whitespace_tokens(c), lambda t: F.array_contains(wanted, t)))


def split_authors(c) -> Column:
    """Author pieces: split on separators, trimmed, empties dropped.

    "A, B, and C" gives ["A", "B", "and C"], as the separator rule implies.
    """
    pieces = F.split(_col(c), AUTHOR_SEPARATOR)
    return F.filter(F.transform(pieces, strip_ws), lambda p: p != F.lit(""))


def search_text(title, abstract) -> Column:
    """Lower-cased "title abstract" for substring keyword matching."""
    return F.lower(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                            F.coalesce(_col(abstract), F.lit(""))))


def document_text(title, abstract) -> Column:
    """Encoder input for a paper: "{title}. {abstract}"."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(". "), F.coalesce(_col(abstract), F.lit("")))


def cite_keys(c) -> Column:
    """Keys of all \\cite-family commands, split on commas, trimmed, distinct in first-seen order."""
    groups = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(CITE_PATTERN), 1)
    keys = F.flatten(F.transform(groups, lambda g: F.transform(F.split(g, ","), strip_ws)))
    return F.array_distinct(keys)


def canonical_id(url) -> Column:
    """Paper id from an entry URL: last path segment without its trailing version."""
    return F.regexp_replace(F.substring_index(_col(url), "/", -1), r"v\d+$", "")
