"""Column expressions for text: whitespace, words, tokens, HTML and ids.

All of these compile to JVM expressions (no Python per row), so they stay
inside whole-stage code generation and work on streaming DataFrames too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as whitespace: U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (as str.strip())."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True for a string that is empty after stripping whitespace; null stays null."""
    return strip_ws(c) == F.lit("")


def split_words(c) -> Column:
    """Split on runs of Unicode whitespace, dropping empty pieces (as str.split())."""
    return F.array_remove(F.split(_col(c), WS_CLASS + "+"), "")


def word_count(c) -> Column:
    """Number of whitespace-separated words; null for null input."""
    col = _col(c)
    return F.when(col.isNotNull(), F.size(split_words(col)).cast("long"))


def collapse_ws(c) -> Column:
    """Replace each whitespace run by one space and strip both ends."""
    return F.btrim(F.regexp_replace(_col(c), WS_CLASS + "+", " "), F.lit(" "))


def tokens(c) -> Column:
    """Maximal runs of Unicode letters and digits, each then lower-cased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0), F.lower)


def clean_html(c) -> Column:
    """Reduce HTML to text.

    Script blocks, then style blocks, are deleted (any case, across lines);
    every other tag becomes one space; whitespace runs collapse to one space
    and the ends are stripped. Entities are left as they are.
    """
    col = _col(c)
    col = F.regexp_replace(col, r"(?is)<script[^>]*>.*?</script>", "")
    col = F.regexp_replace(col, r"(?is)<style[^>]*>.*?</style>", "")
    col = F.regexp_replace(col, r"<[^>]+>", " ")
    return collapse_ws(col)


def chunk_id(path, index, text) -> Column:
    """``chunk_`` + 12 hex digits of SHA-256 over ``path|index|first 100 chars``."""
    key = F.concat_ws("|", _col(path), _col(index).cast("string"), F.substring(_col(text), 1, 100))
    return F.concat(F.lit("chunk_"), F.substring(F.sha2(key, 256), 1, 12))


def has_extension(path, extensions) -> Column:
    """True when ``path`` ends with one of ``extensions`` (exact case, with dot)."""
    col = _col(path)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | col.endswith(ext)
    return cond
