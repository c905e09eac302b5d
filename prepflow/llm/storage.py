"""Session settings for long texts, and reliable intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from prepflow.session import new_work_dir


# Rows that Python gets at once. A thousand documents fill a batch well, and the
# default of ten thousand can be hundreds of MB when texts are long.
BATCH_ROWS = 1_000


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand whole texts to Python in batches of ``BATCH_ROWS`` at most."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def _ensure_shared_dir(spark: SparkSession) -> None:
    """On one machine a session may lack a checkpoint folder; it then gets a temporary one."""
    named = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    if not named and spark.sparkContext.master.split("[")[0] == "local":
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Lineage ends there, so a lost executor costs no recomputation, and the
    planner knows the result's real size when it chooses how to join it. The
    files stay until the cluster clears its checkpoint folder.
    """
    spark = df.sparkSession
    _ensure_shared_dir(spark)
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
