"""Fragments shared by the DuckDB reference queries that test the jobs.

The reference queries restate, in plain SQL over the same tables, what a job
returns; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from prepflow.functions.text import WHITESPACE

# The whitespace set as a DuckDB string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"

# The whitespace set as an RE2 character class.
WS_RE2 = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


def number_sql(expr: str) -> str:
    """A text value parsed as a number the way the jobs parse it, else NULL."""
    s = strip_sql(f"CAST({expr} AS VARCHAR)")
    pattern = (r"^[+-]?(([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)"
               r"([eE][+-]?[0-9](_?[0-9])*)?|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]|[nN][aA][nN])$")
    return (f"CASE WHEN regexp_full_match({s}, '{pattern}') "
            f"THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) END")


def number_or_zero_sql(expr: str) -> str:
    return f"coalesce({number_sql(expr)}, 0.0)"


def _iso_date_sql(v: str, pattern: str, y: int, m: int, d: int) -> str:
    yy = f"TRY_CAST(regexp_extract({v}, '{pattern}', {y}) AS INTEGER)"
    mm = f"TRY_CAST(regexp_extract({v}, '{pattern}', {m}) AS INTEGER)"
    dd = f"TRY_CAST(trim(regexp_extract({v}, '{pattern}', {d})) AS INTEGER)"
    leap = f"(({yy} % 4 = 0 AND {yy} % 100 <> 0) OR {yy} % 400 = 0)"
    dim = (f"CASE WHEN {mm} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END "
           f"WHEN {mm} IN (4, 6, 9, 11) THEN 30 ELSE 31 END")
    return (f"CASE WHEN regexp_full_match({v}, '{pattern}') AND {yy} >= 1 AND {dd} <= {dim} "
            f"THEN printf('%04d-%02d-%02d', {yy}, {mm}, {dd}) END")


def standardize_date_sql(v: str) -> str:
    month = "(1[0-2]|0[1-9]|[1-9])"
    day = "(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
    year = "([0-9]{4})"
    parts = [
        _iso_date_sql(v, f"{month}/{day}/{year}", 3, 1, 2),
        _iso_date_sql(v, f"{day}-{month}-{year}", 3, 2, 1),
        _iso_date_sql(v, f"{year}-{month}-{day}", 1, 2, 3),
    ]
    return f"coalesce({', '.join(parts)}, {v})"


def tokens_sql(expr: str) -> str:
    return f"list_transform(regexp_extract_all({expr}, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t))"


def words_sql(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '{WS_RE2}+'), lambda w: w <> '')"
