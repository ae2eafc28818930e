"""Session-level helpers: the checkpoint folder and the run context."""

from __future__ import annotations

import datetime as dt
import getpass
import re
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, registered with the SparkContext.

    On a cluster the setting is required. A local-mode session (one machine) without it gets
    a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: lineage cuts need a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="feedwright-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage: write `df` once as Parquet under the shared checkpoint folder and read it back.

    The stored copy survives lost executors, later reads prune columns, and unlike an RDD
    checkpoint the rows are computed only once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/feedwright-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp without time zone holding exactly the given wall-clock time.

    Built from text, so neither the Python process's zone nor the session's zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunContext:
    """Values that replace the clock and the user for one run, so reruns are reproducible.

    as_of      the reference date for ages, staleness and future-date checks
    run_ts     the run time written to quarantined_at, detected_at and mart_loaded_at
    loaded_by  the user recorded in the audit log
    """

    as_of: dt.date = field(default_factory=dt.date.today)
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    loaded_by: str = field(default_factory=getpass.getuser)
