"""Session helpers shared by the iterative and streaming operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) and shared by all executors.  Only a
    local-mode session without one gets a fresh temporary folder, because
    there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative operators cut their lineage there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakeflow-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stakeflow/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, metrics: dict[str, Column] | None = None):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result has a file scan as its whole lineage, so a lost executor
    re-reads finished files instead of replaying earlier iterations, and
    plans stay small however many iterations came before.  ``metrics`` are
    aggregate expressions observed while writing (no extra job); with them
    the call returns ``(frame, values)``.
    """
    return write_step(df, scratch_path(df.sparkSession, "step"), metrics)


def write_step(df: DataFrame, path: str, metrics: dict[str, Column] | None = None):
    """``materialize`` into a given new folder (see there)."""
    spark = df.sparkSession
    obs = None
    if metrics:
        obs = Observation()
        df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    if obs is None:
        return out
    values = obs.get
    return out, {k: values.get(k) for k in metrics}


# From this many rows on, a table is worth storing in buckets.
BUCKET_ROWS = 10_000_000


@contextmanager
def bucketed_table(df: DataFrame, name: str, keys: list[str]) -> Iterator[DataFrame]:
    """``df`` stored below the shared checkpoint folder for many joins on ``keys``.

    A large table lies in buckets by the keys, as many as the session has shuffle
    partitions: joins read them in place instead of shuffling these rows again.  A
    small one is stored plainly, as Spark then needs fewer tasks.  The catalog
    knows the table only inside the ``with`` block.
    """
    spark = df.sparkSession
    rows, seen = materialize(df, {"rows": F.count(F.lit(1))})
    if (seen["rows"] or 0) < BUCKET_ROWS:
        yield rows
        return
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    # One task per bucket, so each bucket is one file.
    writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    writer.option("path", scratch_path(spark, name)).format("parquet").saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
