"""One current account per e-mail address, kept up to date from cleaned sign-up files.

An account holds the values of its latest sign-up and sums over all of them. Each
is a maximum, minimum or sum, so files can be merged in any order, and the stored
accounts need nothing but their own row to take new sign-ups in. The names of
merged files are kept with the accounts and published in the same step: a file
counts once, also if a run is repeated or fails midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators import cleaning
from prepflow.plans.sql_helpers import standardize_date_sql, strip_sql
from prepflow.session import new_work_dir, read_table, saved
from prepflow.sources.keyed_store import BUCKETS, KeyedStore

VALUES = ["id", "name", "joined_on", "amount", "referral"]
DATA_COLUMNS = ["id", "name", "email", "joined_on", "amount", "referral"]

# The latest sign-up has the last arrival, then the last file name, then the last line.
ACCOUNT = ("email string, latest struct<ingested_at:timestamp,source_file:string,line_no:bigint,"
           "id:string,name:string,joined_on:string,amount:string,referral:string>, "
           "signups bigint, first_seen timestamp, last_seen timestamp")
FILES = "source_file string"


def stored_accounts(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedStore:
    return KeyedStore(spark, root, "email", ACCOUNT, buckets)


def accounts(store: KeyedStore) -> DataFrame:
    """``email, id, name, joined_on, amount, referral, signups, first_seen, last_seen`` of every account."""
    return store.rows().select("email", *[f"latest.{c}" for c in VALUES], "signups", "first_seen", "last_seen")


def _combined(parts: DataFrame) -> DataFrame:
    return parts.groupBy("email").agg(F.max("latest").alias("latest"), F.sum("signups").alias("signups"),
                                      F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def merge_signups(store: KeyedStore, signups: DataFrame) -> DataFrame:
    """Merge the files of cleaned ``signups`` that were not merged before; returns all accounts.

    Addresses that are equal in lower case are one account. Only the buckets of
    accounts with new sign-ups are written.
    """
    merged = store.table("files", FILES)
    new = signups.join(merged, "source_file", "left_anti")
    files = saved(new.select("source_file").distinct(), "new-files")
    if files.isEmpty():
        return accounts(store)
    latest = F.struct("ingested_at", "source_file", F.col("line_no").cast("long").alias("line_no"), *VALUES)
    changed = saved(_combined(new.select(F.lower("email").alias("email"), latest.alias("latest"), F.lit(1).alias("signups"),
                                         F.col("ingested_at").alias("first_seen"), F.col("ingested_at").alias("last_seen"))),
                    "new-signups")
    store.change(changed, lambda old: _combined(old.unionByName(changed)), tables={"files": merged.union(files)})
    return accounts(store)


def as_read(landed: DataFrame) -> DataFrame:
    """Landed sign-up lines with the values that their files hold.

    A cell of a CSV file is never null, as files can't tell null from empty; their
    header lacks the referral.
    """
    csv = F.col("source_file").endswith(".csv")
    return landed.withColumns({c: F.when(csv, F.coalesce(c, F.lit(""))).otherwise(F.col(c))
                               for c in ("id", "name", "email", "signup_date", "amount")}
                              | {"referral": F.when(~csv, F.col("referral"))})


def cleaned_signups(landed: DataFrame) -> DataFrame:
    """Landed sign-up lines after the cleaning steps, with the place and arrival of the line that stays."""
    return cleaning.clean(as_read(landed), rename="signup_date=joined_on", date_fields=["joined_on"],
                          required=["id", "email"], data_cols=DATA_COLUMNS)


def signup_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of all sign-up files: half of the files are merged first, then all that are new."""
    signups = cleaned_signups(read_table(spark, tables_dir, "signups"))
    store = stored_accounts(spark, new_work_dir(spark, "accounts"))
    merge_signups(store, signups.where(F.crc32("source_file") % 2 == 0))
    return merge_signups(store, signups)


def _cell_sql(column: str) -> str:
    return strip_sql(f"CASE WHEN source_file LIKE '%.csv' THEN coalesce({column}, '') ELSE {column} END")


SIGNUP_ACCOUNTS_SQL = f"""
WITH t AS (SELECT source_file, line_no, ingested_at, {_cell_sql('id')} AS id, {_cell_sql('name')} AS name,
                  {_cell_sql('email')} AS email, {_cell_sql('signup_date')} AS d, {_cell_sql('amount')} AS amount,
                  CASE WHEN source_file NOT LIKE '%.csv' THEN {strip_sql('referral')} END AS referral FROM signups),
r AS (SELECT source_file, id, name, email, {standardize_date_sql('d')} AS joined_on, amount, referral,
             min(line_no) AS line_no, min(ingested_at) AS ingested_at
      FROM t WHERE id <> '' AND email <> '' GROUP BY ALL),
n AS (SELECT *, lower(email) AS address, row_number() OVER (
        PARTITION BY lower(email) ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS place FROM r),
s AS (SELECT address, count(*) AS signups, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen FROM n GROUP BY 1)
SELECT address AS email, id, name, joined_on, amount, referral, signups, first_seen, last_seen
FROM n JOIN s USING (address) WHERE place = 1
"""
