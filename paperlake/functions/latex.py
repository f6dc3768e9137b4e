"""Decoding LaTeX escapes in author names to Unicode.

Spark SQL has no Unicode normalisation, so decoding is a small vectorised
pandas UDF. Callers apply it to distinct names only, after aggregation.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Accent commands and the combining character each one adds to the next letter:
# \` grave, \' acute, \^ circumflex, \~ tilde, \= macron, \u breve,
# \. dot above, \" diaeresis, \H double acute, \v caron, \c cedilla, \k ogonek.
ACCENTS = {
    "`": "\u0300", "'": "\u0301", "^": "\u0302", "~": "\u0303", "=": "\u0304",
    "u": "\u0306", ".": "\u0307", '"': "\u0308", "H": "\u030b", "v": "\u030c",
    "c": "\u0327", "k": "\u0328",
}

# Letter commands and the character each one stands for.
LETTERS = {
    "o": "ø", "O": "Ø", "aa": "å", "AA": "Å", "ae": "æ", "AE": "Æ",
    "l": "ł", "L": "Ł", "ss": "ß", "i": "ı",
}

_LETTER_RE = re.compile(r"\\(aa|AA|ae|AE|ss|o|O|l|L|i)(?![A-Za-z])(?:\{\})?")
# Symbol accents take the letter directly or in braces; letter accents need braces or a space.
_SYMBOL_ACCENT_RE = re.compile(r"\\([`'^~=.\"])\s*(?:\{\s*([^\W\d_])\s*\}|([^\W\d_]))")
_WORD_ACCENT_RE = re.compile(r"\\([uHvck])(?:\s*\{\s*([^\W\d_])\s*\}|\s+([^\W\d_]))")


def _accent(match: re.Match) -> str:
    letter = match.group(2) or match.group(3)
    # The dotless i only makes room for an accent.
    letter = "i" if letter == LETTERS["i"] else letter
    return letter + ACCENTS[match.group(1)]


def decode_latex(name: str | None) -> str | None:
    """'Klav\\v{z}ar' -> 'Klavžar', '{\\o}' -> 'ø'; remaining braces removed, result NFC."""
    if name is None:
        return None
    text = _LETTER_RE.sub(lambda m: LETTERS[m.group(1)], name)
    text = _SYMBOL_ACCENT_RE.sub(_accent, text)
    text = _WORD_ACCENT_RE.sub(_accent, text)
    text = text.replace("{", "").replace("}", "")
    return unicodedata.normalize("NFC", text)


@pandas_udf(StringType())
def _decode_latex_udf(names: pd.Series) -> pd.Series:
    return names.map(decode_latex, na_action="ignore")


def decode_latex_col(c) -> Column:
    """Column form of :func:`decode_latex`; apply to distinct values."""
    return _decode_latex_udf(F.col(c) if isinstance(c, str) else c)
