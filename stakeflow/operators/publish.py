"""Publishing a daily table behind checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.runtime import write_step

RELEASES = "release int, day string, path string"


class PublicationStopped(RuntimeError):
    """A check failed; the last published version stays in place."""


def keyed_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that turn ``old`` into ``new``: keys, ``op`` and the new values.

    ``delete`` names a key that is gone and has no values; ``upsert`` brings a new
    or changed row.  Null equals null.  Keys are unique and not null.
    """
    values = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*values).alias("_old"))
    after = new.select(*keys, F.struct(*values).alias("_new"))
    both = before.join(after, keys, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    op = F.when(F.col("_new").isNull(), "delete").otherwise("upsert").alias("op")
    return both.select(*keys, op, *[F.col("_new")[c].alias(c) for c in values])


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the rows of ``keyed_changes`` applied."""
    kept = old.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.where(F.col("op") == "upsert").drop("op").select(*old.columns))


class PublishedTable:
    """A table that readers only see in versions that passed all checks.

    Every version has a folder of its own below ``root``.  The last row of the
    small table ``releases`` says which one is published: that row is written
    when all checks have passed, so a publication that stops on the way leaves
    the last version as it was.  One publication runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], RELEASES).write.mode("ignore").parquet(f"{self.root}/releases")

    def _last(self):
        releases = self.spark.read.schema(RELEASES).parquet(f"{self.root}/releases")
        return releases.agg(F.max(F.struct("release", "day", "path")).alias("x")).first().x

    def current(self) -> DataFrame | None:
        """The published version; None before the first one."""
        last = self._last()
        return self.spark.read.parquet(last.path) if last else None

    def publish(self, day: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Publish the table of a day and return the changes since the last published one.

        Stops if the table is empty, if nothing has changed, or if the published
        rows with the changes applied are not as many as the day's.
        """
        run = uuid.uuid4().hex
        path = lambda kind: f"{self.root}/{kind}/{day}-{run}"
        new = write_step(rows, path("days"))
        size = new.count()
        if not size:
            raise PublicationStopped(f"the table of {day} is empty")
        last = self._last()
        old = self.spark.read.parquet(last.path) if last else new.where(F.lit(False))
        changes = write_step(keyed_changes(old, new, keys), path("changes"))
        if changes.isEmpty():
            raise PublicationStopped(f"nothing has changed by {day}")
        applied = write_step(apply_changes(old, changes, keys), path("published"))
        if (found := applied.count()) != size:
            raise PublicationStopped(f"{found} rows would be published for {day}, which has {size}")
        release = [((last.release if last else 0) + 1, day, path("published"))]
        self.spark.createDataFrame(release, RELEASES).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return changes
