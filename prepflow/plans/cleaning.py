"""Cleaning steps run over the sign-up table, one step at a time.

These jobs apply a single cleaning operator to every row of the landed
sign-up lines, so each step can be inspected and tested on its own. The
end-to-end job over landed files is :mod:`prepflow.plans.etl`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators import cleaning
from prepflow.plans.sql_helpers import standardize_date_sql, strip_sql
from prepflow.session import read_table

SIGNUP_DATA_COLS = ["id", "name", "email", "signup_date", "amount", "referral"]
RENAME_EXAMPLE = "signup_date=joined_on, id=amount,amount=id,nosuch=x"


def trim_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-up line with all string values stripped of Unicode whitespace."""
    return cleaning.trim_strings(read_table(spark, tables_dir, "signups"))


def rename_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up lines with columns renamed at once (a swap and an unknown name included)."""
    return cleaning.rename_columns(read_table(spark, tables_dir, "signups"), RENAME_EXAMPLE)


def standardize_signup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's raw sign-up date beside its ISO form (or the unchanged value)."""
    df = read_table(spark, tables_dir, "signups").select(
        "source_file", "line_no", F.col("signup_date").alias("raw"), "signup_date")
    return cleaning.standardize_dates(df, ["signup_date"])


def require_signup_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up lines whose id and email are both present."""
    return cleaning.require_columns(read_table(spark, tables_dir, "signups"), ["id", "email"])


def dedupe_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up lines without whole-row repeats inside a file, first line kept."""
    return cleaning.dedupe_rows(read_table(spark, tables_dir, "signups"), SIGNUP_DATA_COLS)


_STRING_COLS = ["source_file", "id", "name", "email", "signup_date", "amount", "referral"]

TRIM_SIGNUPS_SQL = (
    "SELECT " + ", ".join(
        f"{strip_sql(c)} AS {c}" if c in _STRING_COLS else c
        for c in ["source_file", "line_no", "id", "name", "email", "signup_date", "amount", "referral",
                  "ingested_at"]
    ) + " FROM signups"
)

RENAME_SIGNUPS_SQL = (
    "SELECT source_file, line_no, id AS amount, name, email, signup_date AS joined_on, "
    "amount AS id, referral, ingested_at FROM signups"
)

STANDARDIZE_SIGNUP_DATES_SQL = (
    f"SELECT source_file, line_no, signup_date AS raw, {standardize_date_sql('signup_date')} AS signup_date "
    "FROM signups"
)

REQUIRE_SIGNUP_FIELDS_SQL = (
    "SELECT * FROM signups WHERE id IS NOT NULL AND id <> '' AND email IS NOT NULL AND email <> ''"
)

DEDUPE_SIGNUPS_SQL = """
SELECT source_file, min(line_no) AS line_no, id, name, email, signup_date, amount, referral,
       arg_min(ingested_at, line_no) AS ingested_at
FROM signups
GROUP BY source_file, id, name, email, signup_date, amount, referral
"""
