"""Column expressions for values held as text: numbers, dates, missing cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepflow.functions.text import strip_ws

# A decimal number as Python's float() reads it once surrounding whitespace
# is stripped: optional sign, digits (single underscores allowed between
# digits), optional fraction and exponent; or inf / infinity / nan.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    r"(?i)^[+-]?(?:(?:" + _DIGITS + r"(?:\." + "(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:e[+-]?" + _DIGITS + r")?|inf|infinity|nan)$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double as Python's float() would read it, else null.

    Spark's own cast accepts forms Python rejects (``1d``, hex floats) and
    rejects underscores, so the value is checked against a pattern first.
    """
    s = strip_ws(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), F.regexp_replace(s, "_", "").try_cast("double"))


def number_or_zero(c) -> Column:
    """Feature coercion: parsed number, or 0.0 when missing or unparseable."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def is_missing(c) -> Column:
    """Null or exactly the empty string."""
    col = _col(c)
    return col.isNull() | (col.cast("string") == F.lit(""))


# The date layouts the cleaning job understands, tried in this order:
# month/day/year, day-month-year, year-month-day. Month and day have one or
# two digits (the day may also be a space and one digit), the year four.
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
_YEAR = r"([0-9]{4})"
DATE_LAYOUTS = [
    (r"^" + _MONTH + "/" + _DAY + "/" + _YEAR + r"\z", (3, 1, 2)),
    (r"^" + _DAY + "-" + _MONTH + "-" + _YEAR + r"\z", (3, 2, 1)),
    (r"^" + _YEAR + "-" + _MONTH + "-" + _DAY + r"\z", (1, 2, 3)),
]


def _iso_date(value: Column, pattern: str, groups: tuple[int, int, int]) -> Column:
    ymd = F.replace(F.regexp_replace(value, pattern, "-".join(f"${g}" for g in groups)), F.lit(" "), F.lit(""))
    return F.when(value.rlike(pattern) & ~value.contains("0000"), ymd.try_cast("date").cast("string"))


def standardize_date(c) -> Column:
    """ISO ``YYYY-MM-DD`` for a whole value in a known layout, else the value unchanged.

    The first layout whose pattern matches and whose date exists wins;
    impossible dates (02/30/2024), two-digit years, padding and time parts
    leave the value as it was.
    """
    col = _col(c)
    text = col.cast("string")
    return F.coalesce(*[_iso_date(text, p, g) for p, g in DATE_LAYOUTS], col)
