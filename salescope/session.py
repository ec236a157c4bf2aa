"""Session-level helpers: the shared folder for job output and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 2000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, streaming checkpoints and lineage cuts go below it, so that
    they survive the loss of any executor.  A machine-local temporary folder
    would not.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an object-store or HDFS path) before running jobs"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/salescope/{job}/{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile sends Python at most ``BATCH_ROWS`` rows at a time.

    An executor holds several copies of a batch, in the JVM and in Python, for
    every task.  With whole documents in it, Spark's usual 10,000 rows take
    hundreds of megabytes.
    """
    usual = spark.conf.get(_BATCH)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(_BATCH, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH, usual)


def cut_lineage(df: DataFrame, job: str = "lineage") -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    The result no longer depends on the plan that produced it: a lost
    executor costs a re-read, not a recomputation.  Parquet keeps it
    columnar and compressed, unlike serialised rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
