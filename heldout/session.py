"""Session helpers: building a local session and locating the shared work folder.

Jobs write side outputs (split assignments, quarantined rows, metric reports,
round-trip files, streaming sinks and checkpoints) under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage
that survives the loss of any executor.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "heldout",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for small local runs: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for side outputs, named by ``spark.checkpoint.dir``.

    Raises when the session names none: any other folder might be local to one machine.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/heldout/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


class RunFolder:
    """Side outputs of one job run: each is written once, as a named sub-folder."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = path or run_dir(spark, job)

    def sub(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> str:
        """Write ``df`` under ``name``; the folder is new, so the write never overwrites."""
        target = self.sub(name)
        df.write.mode("errorifexists").format(fmt).save(target)
        return target

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and read it back: later steps start from the stored rows."""
        return self.spark.read.schema(df.schema).parquet(self.write(df, name))

    def quarantine(self, rejected: DataFrame) -> None:
        """Write the rejected rows as ``quarantine`` and their number as ``quarantine_count``."""
        self.write(self.table(rejected, "quarantine").groupBy().count(), "quarantine_count")
