"""What became of landed sign-ups: the lines that cleaning drops, and business figures per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.functions.values import is_missing, parse_number
from prepflow.operators import cleaning
from prepflow.plans.accounts import DATA_COLUMNS, as_read, cleaned_signups
from prepflow.plans.reporting import Report, manifest, report_folder, write_report
from prepflow.plans.sql_helpers import number_sql, standardize_date_sql, strip_sql
from prepflow.session import new_work_dir, read_table, saved

RAW_COLUMNS = ["id", "name", "email", "signup_date", "amount", "referral"]

# Amounts outside of these limits are left out of the daily totals.
LEAST_AMOUNT, MOST_AMOUNT = 0.0, 10_000.0

ACTIVE_DAYS = 7


# --- rejected lines --------------------------------------------------------------------

def rejected_lines(landed: DataFrame) -> DataFrame:
    """``source_file, line_no, reasons, first_line`` and the values as read, of every line that cleaning drops.

    Reasons are ``missing_id`` and ``missing_email``, else ``repeat``: an earlier
    line of the file, ``first_line``, is equal after cleaning. Equal lines are
    counted before they are shuffled, and only those that have a repeat are joined
    with the line that stays.
    """
    line = as_read(landed).select("source_file", "line_no", *RAW_COLUMNS, F.struct("line_no", *RAW_COLUMNS).alias("line"))
    cleaned = cleaning.clean(line, rename="signup_date=joined_on", date_fields=["joined_on"], dedupe=False)
    reasons = F.array_compact(F.array(F.when(is_missing("id"), "missing_id"), F.when(is_missing("email"), "missing_email")))
    judged = cleaned.select("source_file", "line", F.struct(*DATA_COLUMNS).alias("values"), reasons.alias("reasons"))
    missing = judged.where(F.size("reasons") > 0).select(
        "source_file", "line", "reasons", F.lit(None).cast("int").alias("first_line"))

    lines = judged.where(F.size("reasons") == 0).groupBy("source_file", "values", "line").agg(F.count("*").alias("times"))
    first = (lines.groupBy("source_file", "values").agg(F.min("line").alias("first"), F.sum("times").alias("all_times"))
             .where("all_times > 1"))
    spare = F.col("times") - (F.col("line") == F.col("first")).cast("int")
    repeats = (lines.join(first, ["source_file", "values"])
               .select("source_file", "line", F.array(F.lit("repeat")).alias("reasons"),
                       F.col("first.line_no").alias("first_line"), F.explode(F.array_repeat(F.lit(1), spare.cast("int")))))
    return missing.union(repeats.drop("col")).select("source_file", "line.line_no", "reasons", "first_line",
                                                     *[f"line.{c}" for c in RAW_COLUMNS])


def rejected_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines of all sign-up files to a folder of their own, for their senders."""
    return saved(rejected_lines(read_table(spark, tables_dir, "signups")), "rejected")


# --- daily figures ---------------------------------------------------------------------

def daily_metrics(signups: DataFrame) -> DataFrame:
    """Per day with sign-ups: ``signups, new_people, people_7d, amount_total, amounts_left_out``.

    ``signups`` are cleaned and have ``ingested_at``, whose UTC date is the day. A
    person is an e-mail address in lower case. Each day of a person counts as
    active from then until a week has passed or the person comes again, so a
    running sum of starts less ends gives the people of the last seven days.
    """
    amount = parse_number("amount")
    usable = F.when(amount.between(LEAST_AMOUNT, MOST_AMOUNT), amount)
    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    visits = (signups.select(F.lower("email").alias("person"), day.alias("day"), usable.alias("usable"))
              .groupBy("person", "day").agg(F.count("*").alias("signups"), F.count("usable").alias("counted"),
                                            F.coalesce(F.sum("usable"), F.lit(0.0)).alias("amount")))
    own = Window.partitionBy("person").orderBy("day")
    again = F.lead("day").over(own)
    rows = visits.select("*", F.lag("day").over(own).isNull().cast("long").alias("new"),
                         F.least(again, F.date_add("day", ACTIVE_DAYS)).alias("end"))
    none = F.lit(0).cast("long")
    changes = rows.select(F.explode(F.array(
        F.struct("day", F.lit(1).alias("change"), "signups", "new", "counted", "amount"),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"), none.alias("signups"), none.alias("new"),
                 none.alias("counted"), F.lit(0.0).alias("amount")))).alias("c")).select("c.*")
    # One row per day is left here, so a window over all of them is small.
    days = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("change", "signups", "new", "counted", "amount")])
    return (days.withColumn("active", F.sum("change").over(Window.orderBy("day"))).where("signups > 0")
            .select("day", "signups", F.col("new").alias("new_people"), F.col("active").alias("people_7d"),
                    F.col("amount").alias("amount_total"), (F.col("signups") - F.col("counted")).alias("amounts_left_out")))


def daily_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily figures of all sign-ups as the report 'Daily Metrics'."""
    rows = saved(daily_metrics(cleaned_signups(read_table(spark, tables_dir, "signups"))), "daily-metrics")
    now = dt.datetime.now(dt.timezone.utc)
    columns = rows.columns
    write_report(Report(rows, columns, [], columns, columns, manifest(rows, "Daily Metrics", now), report_folder(now)),
                 new_work_dir(spark, "reports"))
    return rows


# --- the same in SQL -------------------------------------------------------------------

_READ = ", ".join([f"CASE WHEN source_file LIKE '%.csv' THEN coalesce({c}, '') ELSE {c} END AS {c}" for c in RAW_COLUMNS[:-1]]
                  + ["CASE WHEN source_file NOT LIKE '%.csv' THEN referral END AS referral"])
_CLEANED = f"""
t AS (SELECT source_file, line_no, ingested_at, {_READ} FROM signups),
c AS (SELECT *, {', '.join(f"{strip_sql(c)} AS clean_{c}" for c in RAW_COLUMNS)} FROM t),
d AS (SELECT * REPLACE ({standardize_date_sql('clean_signup_date')} AS clean_signup_date) FROM c),
p AS (SELECT *, coalesce(clean_id, '') = '' AS no_id, coalesce(clean_email, '') = '' AS no_email FROM d),
r AS (SELECT *, row_number() OVER same AS place, min(line_no) OVER same AS first FROM p
      WINDOW same AS (PARTITION BY source_file, no_id OR no_email, {', '.join(f'clean_{c}' for c in RAW_COLUMNS)}
                      ORDER BY line_no))"""

REJECTED_SIGNUPS_SQL = f"""
WITH {_CLEANED}
SELECT source_file, line_no,
       CASE WHEN no_id AND no_email THEN ['missing_id', 'missing_email'] WHEN no_id THEN ['missing_id']
            WHEN no_email THEN ['missing_email'] ELSE ['repeat'] END AS reasons,
       CASE WHEN NOT no_id AND NOT no_email THEN first END AS first_line, {', '.join(RAW_COLUMNS)}
FROM r WHERE no_id OR no_email OR place > 1
"""

DAILY_METRICS_SQL = f"""
WITH {_CLEANED},
k AS (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(clean_email) AS person,
             {number_sql('clean_amount')} AS amount
      FROM r WHERE NOT no_id AND NOT no_email AND place = 1),
f AS (SELECT person, min(day) AS day FROM k GROUP BY 1)
SELECT day, count(*) AS signups, (SELECT count(*) FROM f WHERE f.day = k.day) AS new_people,
       (SELECT count(DISTINCT person) FROM k AS w WHERE w.day BETWEEN k.day - 6 AND k.day) AS people_7d,
       coalesce(sum(amount) FILTER (amount BETWEEN 0 AND 10000), 0.0) AS amount_total,
       count(*) - count(*) FILTER (amount BETWEEN 0 AND 10000) AS amounts_left_out
FROM k GROUP BY day
"""
