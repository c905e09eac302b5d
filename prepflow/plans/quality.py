"""Data-quality jobs over the tables, driven by the ``dq_rules`` configuration.

``dq_rules`` holds, per dataset, the expected columns and optional numeric
bounds. It is configuration (a handful of rows), so it is read to the driver
and turned into column expressions; the data itself is only aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators import quality
from prepflow.plans.sql_helpers import WS_SQL, number_sql
from prepflow.session import read_table

SIGNUP_CHECK_COLS = ["id", "name", "email", "signup_date", "amount", "referral"]
SIGNUP_META_COLS = ["source_file", "line_no", "ingested_at"]


def load_rules(spark: SparkSession, tables_dir: str, dataset: str | None = None):
    """Expected columns and range rules from ``dq_rules`` (for one dataset, or all)."""
    rules = read_table(spark, tables_dir, "dq_rules")
    if dataset is not None:
        rules = rules.where(F.col("dataset") == dataset)
    rows = rules.orderBy("rule_id").collect()
    expected = [r["column_name"] for r in rows if r["expected"]]
    ranges = [quality.RangeRule(r["column_name"], r["min_value"], r["max_value"], r["rule_id"])
              for r in rows if r["min_value"] is not None or r["max_value"] is not None]
    datasets = {r["rule_id"]: r["dataset"] for r in rows}
    return expected, ranges, datasets


def signup_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of null-or-empty values per sign-up column, graded at 5%."""
    df = read_table(spark, tables_dir, "signups")
    return quality.column_checks(df, null_columns=SIGNUP_CHECK_COLS).select(
        "name", "status", "metric", "value", "threshold")


def signup_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank (whitespace-only) values per sign-up text column, as warnings."""
    df = read_table(spark, tables_dir, "signups")
    return quality.column_checks(df, blank_columns=SIGNUP_CHECK_COLS).select(
        "name", "status", "metric", "value")


def signup_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up columns against the expected list from the rules."""
    expected, _, _ = load_rules(spark, tables_dir, "signups")
    df = read_table(spark, tables_dir, "signups")
    actual = [c for c in df.columns if c not in SIGNUP_META_COLS]
    return quality.schema_checks(spark, actual, expected).select("name", "status", "message")


def detected_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detected key column of three tables (null where none qualifies)."""
    frames = [quality.key_column_frame(read_table(spark, tables_dir, t), t)
              for t in ("signups", "train_rows", "requests")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus key occurrences: sign-up ids and chat conversation ids."""
    parts = []
    for table, key in (("signups", "id"), ("chat_turns", "conv_id")):
        chk = quality.duplicate_check(read_table(spark, tables_dir, table), key)
        parts.append(chk.select(F.lit(table).alias("table_name"), "status", "metric", "value"))
    return parts[0].unionByName(parts[1])


def configured_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range rule of ``dq_rules`` applied to its dataset, one pass per dataset."""
    _, ranges, datasets = load_rules(spark, tables_dir)
    by_dataset: dict[str, list[quality.RangeRule]] = {}
    for rule in ranges:
        by_dataset.setdefault(datasets[rule.rule_id], []).append(rule)
    parts = []
    for dataset, rules in by_dataset.items():
        checks = quality.range_checks(read_table(spark, tables_dir, dataset), rules)
        parts.append(checks.select("rule_id", "name", "status", "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_rows_basic_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic suite (nulls, schema, duplicates on row_key, blanks) on training rows."""
    expected, _, _ = load_rules(spark, tables_dir, "train_rows")
    df = read_table(spark, tables_dir, "train_rows")
    return quality.run_suite(df, suite="basic", expected=expected, key="row_key").select(
        "name", "status", "metric", "value", "threshold")


def applied_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All range rules of the rules table, judged in the tables that they are for."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("signups", "train_rows", "score_rows")}
    return quality.apply_rules(read_table(spark, tables_dir, "dq_rules"), tables)


def _null_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        pct = f"(100.0 * count_if({c} IS NULL OR {c} = '') / count(*))"
        parts.append(
            f"SELECT 'null_{c}' AS name, CASE WHEN {pct} > 5.0 THEN 'FAIL' WHEN {pct} > 0 THEN 'WARN' "
            f"ELSE 'PASS' END AS status, 'null_pct' AS metric, "
            f"CASE WHEN {pct} > 0 THEN round_even({pct} * 100, 0) / 100 ELSE 0.0 END AS value, "
            f"5.0 AS threshold FROM {table}")
    return " UNION ALL ".join(parts)


def _blank_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        b = f"count_if(trim({c}, {WS_SQL}) = '')"
        parts.append(
            f"SELECT 'empty_{c}' AS name, CASE WHEN {b} > 0 THEN 'WARN' ELSE 'PASS' END AS status, "
            f"CASE WHEN {b} > 0 THEN 'empty_count' END AS metric, "
            f"CASE WHEN {b} > 0 THEN CAST({b} AS DOUBLE) END AS value FROM {table} HAVING count({c}) > 0")
    return " UNION ALL ".join(parts)


SIGNUP_NULLS_SQL = _null_sql("signups", SIGNUP_CHECK_COLS)
SIGNUP_BLANKS_SQL = _blank_sql("signups", SIGNUP_CHECK_COLS)

SIGNUP_SCHEMA_SQL = """
WITH expected AS (SELECT column_name FROM dq_rules WHERE dataset = 'signups' AND expected),
actual AS (SELECT unnest(['id', 'name', 'email', 'signup_date', 'amount', 'referral']) AS column_name),
missing AS (SELECT column_name FROM expected EXCEPT SELECT column_name FROM actual),
extra AS (SELECT column_name FROM actual EXCEPT SELECT column_name FROM expected)
SELECT 'schema_missing' AS name,
       CASE WHEN (SELECT count(*) FROM missing) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce((SELECT string_agg(column_name, ', ' ORDER BY column_name) FROM missing), '') AS message
WHERE (SELECT count(*) FROM expected) > 0
UNION ALL
SELECT 'schema_extra', 'WARN', (SELECT string_agg(column_name, ', ' ORDER BY column_name) FROM extra)
WHERE (SELECT count(*) FROM extra) > 0 AND (SELECT count(*) FROM expected) > 0
UNION ALL
SELECT 'schema', 'WARN', 'no expected schema provided' WHERE (SELECT count(*) FROM expected) = 0
"""

KEY_DUPLICATES_SQL = """
SELECT 'signups' AS table_name, CASE WHEN count(id) - count(DISTINCT id) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       'dupe_count' AS metric, CAST(count(id) - count(DISTINCT id) AS DOUBLE) AS value FROM signups
UNION ALL
SELECT 'chat_turns', CASE WHEN count(conv_id) - count(DISTINCT conv_id) > 0 THEN 'FAIL' ELSE 'PASS' END,
       'dupe_count', CAST(count(conv_id) - count(DISTINCT conv_id) AS DOUBLE) FROM chat_turns
"""

DETECTED_KEYS_SQL = """
SELECT 'signups' AS table_name,
       CASE WHEN count(DISTINCT id) = count(*) AND count_if(id IS NULL OR id = '') = 0 THEN 'id' END AS key_column
FROM signups
UNION ALL SELECT 'train_rows', NULL
UNION ALL SELECT 'requests', NULL
"""


CONFIGURED_RANGES_SQL = f"""
WITH sig AS (
  SELECT * FROM (UNPIVOT (SELECT id, name, email, signup_date, amount, referral, source_file FROM signups)
                 ON id, name, email, signup_date, amount, referral, source_file INTO NAME col VALUE v)
), tr AS (
  SELECT * FROM (UNPIVOT (SELECT f1, f2, f3, f4, f5, f6, target, amount_next FROM train_rows)
                 ON f1, f2, f3, f4, f5, f6, target, amount_next INTO NAME col VALUE v)
), sc AS (
  SELECT * FROM (UNPIVOT (SELECT f1, f2, f3, f4, f5, f6, prediction, batch FROM score_rows)
                 ON f1, f2, f3, f4, f5, f6, prediction, batch INTO NAME col VALUE v)
), vals AS (
  SELECT 'signups' AS ds, col, v FROM sig UNION ALL SELECT 'train_rows', col, v FROM tr
  UNION ALL SELECT 'score_rows', col, v FROM sc
), parsed AS (SELECT ds, col, {number_sql('v')} AS x FROM vals)
SELECT r.rule_id, 'range_' || r.column_name AS name,
       CASE WHEN count_if(coalesce(p.x < r.min_value OR (p.x > r.max_value AND NOT isnan(p.x)), false)) > 0
            THEN 'FAIL' ELSE 'PASS' END AS status,
       'out_of_range' AS metric,
       CAST(count_if(coalesce(p.x < r.min_value OR (p.x > r.max_value AND NOT isnan(p.x)), false)) AS DOUBLE) AS value
FROM dq_rules r LEFT JOIN parsed p ON p.ds = r.dataset AND p.col = r.column_name
WHERE r.min_value IS NOT NULL OR r.max_value IS NOT NULL
GROUP BY r.rule_id, r.column_name
"""
