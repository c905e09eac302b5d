"""The daily report: pool every landed CSV and JSON file into one titled report.

The report is the pooled rows (no cleaning) plus a one-row manifest
(title, generation time, source, version, record count). It is written to
``report_YYYYMMDD_HHMMSS`` under an output folder as JSON Lines or CSV part
files, or rendered as HTML table rows. Missing or empty input gives an empty
report, never an error.

Pool order is CSV files by path, then JSON files by path, rows in file
order. Sequence numbers in that order are computed without a global window:
per-file row counts (one row per file) give each file's offset, and a row's
place in its file comes from its read position.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.session import read_table
from prepflow.sources.files import POSITION, is_csv, scan_landed
from prepflow.sources.sinks import exists, write_csv, write_json

REPORT_SOURCE = "scheduled"
REPORT_VERSION = "2.0"
DEFAULT_TITLE = "Daily Summary Report"
PREVIEW_ROWS = 40
PREVIEW_WIDTH = 100


@dataclass
class Report:
    rows: DataFrame        # pooled rows with source_file and _pos
    columns: list[str]     # data columns, CSV columns first then JSON-only ones
    csv_columns: list[str]  # keys of CSV rows (their header)
    json_columns: list[str]  # keys of JSON rows
    first_columns: list[str]  # keys of the first row, which HTML tables show
    manifest: DataFrame
    folder: str


def report_folder(generated_at: dt.datetime) -> str:
    return "report_" + generated_at.strftime("%Y%m%d_%H%M%S")


def manifest(rows: DataFrame, title: str, generated_at: dt.datetime) -> DataFrame:
    """One row: title, generated_at, source, version, record_count (0 for no rows)."""
    return rows.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(title).alias("title"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.lit(REPORT_SOURCE).alias("source"),
        F.lit(REPORT_VERSION).alias("version"),
        "record_count")


def table_summary(spark: SparkSession, tables_dir: str, table: str, generated_at: dt.datetime,
                  title: str = DEFAULT_TITLE) -> DataFrame:
    """The report manifest for every row of a stored table, stamped with the caller's run time.

    Only the row count is computed (a map-side partial count per file split,
    then one tiny merge), so the cost is a metadata-light scan of the table.
    """
    return manifest(read_table(spark, tables_dir, table), title, generated_at)


def pool(spark: SparkSession, input_root: str) -> tuple[DataFrame, list[str], list[str], list[str], list[str]]:
    """Pooled rows of every CSV and JSON file; empty when the folder is missing.

    Columns come in CSV header order, then keys only JSON files have.
    """
    if not exists(input_root):
        return spark.createDataFrame([], f"source_file string, {POSITION} long"), [], [], [], []
    scan = scan_landed(spark, input_root)
    columns = [c for c in scan.rows.columns if c not in ("source_file", POSITION)]
    return scan.rows, columns, list(scan.csv_columns), [c for c in columns if c in scan.json_columns], \
        list(scan.first_columns)


def build_report(spark: SparkSession, input_root: str, title: str = DEFAULT_TITLE,
                 generated_at: dt.datetime | None = None) -> Report:
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    rows, columns, csv_cols, json_cols, first = pool(spark, input_root)
    return Report(rows, columns, csv_cols, json_cols, first, manifest(rows, title, generated_at),
                  report_folder(generated_at))


def write_report(report: Report, output_root: str, fmt: str = "json") -> str:
    """Write rows and manifest under ``output_root/report_YYYYMMDD_HHMMSS``."""
    folder = f"{output_root.rstrip('/')}/{report.folder}"
    data = report.rows.select(*report.columns) if report.columns else report.rows.select()
    if fmt == "csv":
        write_csv(data, f"{folder}/rows")
    else:
        write_json(data, f"{folder}/rows")
    write_json(report.manifest, f"{folder}/manifest")
    return folder


def with_sequence(rows: DataFrame) -> DataFrame:
    """Add ``seq`` (1-based) in pool order: CSV files by path, JSON by path, file order.

    Each file's offset is a running sum over the per-file table (one row per
    file); the join back is on the file path. No window runs over the rows.
    """
    per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"), F.min(POSITION).alias("_p0"))
    order = Window.orderBy(F.when(is_csv(), 0).otherwise(1), "source_file").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_file.select("source_file", "_p0",
                              F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_off"))
    joined = rows.join(offsets, "source_file")
    return joined.withColumn("seq", (F.col("_off") + F.col(POSITION) - F.col("_p0") + 1).cast("long")).drop(
        "_off", "_p0")


def _shown(col: str, csv_row) -> F.Column:
    """A value as the report prints it: JSON null as None, empty CSV cell as nothing."""
    return F.when(F.col(col).isNull() & ~csv_row, F.lit("None")).otherwise(F.coalesce(F.col(col), F.lit("")))


def html_rows(report: Report) -> DataFrame:
    """``seq, html``: one ``<tr>`` per record over the first row's keys, values unescaped."""
    seq = with_sequence(report.rows)
    shown = report.first_columns
    csv_row = is_csv()
    cells = [F.concat(F.lit("<td>"), _shown(c, csv_row), F.lit("</td>")) for c in shown]
    html = F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")) if cells else F.lit("<tr></tr>")
    return seq.select("seq", html.alias("html"))


def render_html(report: Report, generated_at: dt.datetime) -> DataFrame:
    """The whole page as lines: title, time, count, header, the rows (or No data)."""
    rows = html_rows(report)
    shown = report.first_columns
    head = "".join(f"<th>{c}</th>" for c in shown)
    top = report.manifest.select(F.inline(F.array(
        F.struct(F.lit(0).cast("long").alias("seq"), F.concat(
            F.lit("<html><head><title>"), F.col("title"), F.lit("</title></head><body><h1>"), F.col("title"),
            F.lit("</h1><p>Generated: " + generated_at.isoformat() + "</p><p>Records: "),
            F.col("record_count").cast("string"), F.lit("</p>"),
            F.when(F.col("record_count") == 0, F.lit("<p>No data</p>"))
            .otherwise(F.lit("<table><tr>" + head + "</tr>"))).alias("html")))))
    bottom = report.manifest.select(F.lit(None).cast("long").alias("seq"), F.concat(
        F.when(F.col("record_count") == 0, F.lit("")).otherwise(F.lit("</table>")),
        F.lit("</body></html>")).alias("html"))
    return top.unionByName(rows).unionByName(bottom)


def write_html(report: Report, output_root: str, generated_at: dt.datetime) -> str:
    """Write the page as ordered text part files under the report folder."""
    folder = f"{output_root.rstrip('/')}/{report.folder}/html"
    page = render_html(report, generated_at)
    (page.orderBy(F.col("seq").asc_nulls_last()).select("html").write.mode("overwrite").text(folder))
    return folder


def preview_lines(report: Report, n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> DataFrame:
    """``seq, line`` for the first ``n`` pooled rows: key=value pairs joined by `` | ``.

    Each row shows its own keys in file order (CSV rows their header's,
    JSON rows also ``referral``); the line is cut to ``width`` characters.
    A top-k: each partition keeps its best ``n`` before one small merge.
    """
    csv_row = is_csv()

    def joined(cols):
        if not cols:
            return F.lit("")
        return F.concat_ws(" | ", *[F.concat(F.lit(f"{c}="), _shown(c, csv_row)) for c in cols])

    line = F.substring(F.when(csv_row, joined(report.csv_columns)).otherwise(joined(report.json_columns)),
                       1, width)
    first = (report.rows.select("source_file", POSITION, line.alias("line"))
             .orderBy(F.when(csv_row, 0).otherwise(1), "source_file", POSITION).limit(n))
    return with_sequence(first).select(
        F.col("seq").cast("int").alias("seq"), "line")


__all__ = ["build_report", "write_report", "html_rows", "render_html", "write_html", "preview_lines",
           "manifest", "report_folder", "with_sequence"]
