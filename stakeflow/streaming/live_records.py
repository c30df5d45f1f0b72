"""Patent statistics and tender records kept current from a change log.

A change log names each changed row with its whole new content and a rising
``change_id``; of a row's changes the one with the largest id counts, in
whatever order they arrive.  State lies in Parquet versions by batch id (see
``state``), so a repeated batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators.changes import DELETE
from stakeflow.operators.records import merge_tenders, patent_owners
from stakeflow.runtime import materialize
from stakeflow.sources.export import offload_content
from stakeflow.streaming.state import BUCKET, STATE_BUCKETS, VersionStore, bucket_of

APPLIED = "applied_change"

COUNT_COLUMNS = ["company_id", "kind", "label", "part"]
LABELS = "array<struct<label:string,num:bigint>>"
STACK = f"array<struct<label:string,num:bigint,stack:{LABELS}>>"


class LiveRecords:
    """Tables in hash buckets of their keys; a batch rewrites only the buckets it touches."""

    keys: dict[str, str]
    """Each table with its key; the last one completes a batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = STATE_BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.store = VersionStore(spark, root, buckets)

    def begin(self, tables: dict[str, DataFrame]) -> None:
        """Store the tables as they were before the first change, unless that is done."""
        self.schemas = {name: rows.schema for name, rows in tables.items()}
        for name, rows in tables.items():
            if not self.store.bucket_versions(name, None):
                self._write(name, -1, rows, list(range(self.buckets)))

    def rows(self, name: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """A table after the last finished batch, or before a batch."""
        if before is None:
            before = max(self.store.bucket_versions(list(self.keys)[-1], None).values()) + 1
        empty = self.spark.createDataFrame([], self.schemas[name])
        return self.store.read_buckets(name, before, empty, self.keys[name], buckets)

    def replace(self, name: str, batch_id: int, changed: DataFrame, fresh: DataFrame) -> None:
        """Drop the rows of the ``changed`` keys and add the fresh ones."""
        key = self.keys[name]
        buckets = self.touched(changed, key)
        kept = self.rows(name, batch_id, buckets).join(changed.select(key), key, "left_anti")
        self._write(name, batch_id, kept.unionByName(fresh), buckets)

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        return sorted(r[0] for r in rows.select(bucket_of(F.col(key), self.buckets)).distinct().collect())

    def _write(self, name: str, batch_id: int, rows: DataFrame, buckets: list[int]) -> None:
        self.store.write_buckets(name, batch_id, rows.withColumn(BUCKET, bucket_of(F.col(self.keys[name]), self.buckets)), buckets)

    def newer_changes(self, changes: DataFrame, batch_id: int, applied: str) -> DataFrame:
        """The last change of each row, unless a later one has been applied."""
        key = self.keys[applied]
        columns = [c for c in changes.columns if c != key]
        last = changes.groupBy(key).agg(F.max_by(F.struct(*columns), "change_id").alias("x")).select(key, "x.*")
        done = self.rows(applied, batch_id, self.touched(last, key)).select(key, APPLIED)
        newer = last.join(done, key, "left").where(F.col(APPLIED).isNull() | (F.col("change_id") > F.col(APPLIED)))
        return materialize(newer.drop(APPLIED))

    def process_batch(self, changes: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Run over a stream of changes; with the same checkpoint and folder it goes on where it stopped."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


class LivePatentStatistics(LiveRecords):
    """Patents per company by type, status and year.

    A changed patent takes its old counts back and adds its new ones, for its
    former and its new owners, so no other patent of theirs is read again.
    """

    keys = {"patents": "patent_id", "counts": "company_id"}

    def __init__(self, spark: SparkSession, root: str, patents: DataFrame, buckets: int = STATE_BUCKETS):
        super().__init__(spark, root, buckets)
        stored = patents.withColumns({APPLIED: F.lit(None).cast("bigint"), "gone": F.lit(False)})
        self.begin({"patents": stored, "counts": patent_counts(patents)})

    def process_batch(self, changes: DataFrame, batch_id: int) -> None:
        newer = self.newer_changes(changes, batch_id, "patents")
        if newer.isEmpty():
            return
        old = self.rows("patents", batch_id, self.touched(newer, "patent_id")).join(newer.select("patent_id"), "patent_id", "left_semi")
        fresh = newer.withColumnRenamed("change_id", APPLIED).withColumn("gone", F.col("op") == DELETE).drop("op")
        taken = patent_counts(old.where(~F.col("gone"))).withColumn("num", -F.col("num"))
        moved = materialize(add_counts(taken.unionByName(patent_counts(fresh.where(~F.col("gone"))))))
        self.replace("patents", batch_id, newer, fresh)
        buckets = self.touched(moved, "company_id")
        self._write("counts", batch_id, add_counts(self.rows("counts", batch_id, buckets).unionByName(moved)), buckets)

    def statistics(self) -> DataFrame:
        """One row per company with patents."""
        return patent_statistics(self.rows("counts"))


def patent_counts(patents: DataFrame) -> DataFrame:
    """Patents per owner and kind of label; ``part`` is the patent type within a year."""
    owners = patent_owners(patents, keep=["application_year"])

    def entry(kind: str, label, part: Column | None = None) -> Column:
        part = F.lit(None).cast("string") if part is None else part
        return F.struct(F.lit(kind).alias("kind"), label.cast("string").alias("label"), part.alias("part"))

    kind = F.col("patent_type")
    entries = [
        entry("all", F.lit(None)), entry("type", kind), entry("status", F.col("status_detail")),
        entry("publish_year", F.col("publish_year"), kind),
        entry("application_year", F.coalesce(F.col("application_year").cast("string"), F.lit("0")), kind),
    ]
    rows = owners.select(F.col("owner_id").alias("company_id"), F.explode(F.array(*entries)).alias("x"))
    return rows.groupBy("company_id", "x.kind", "x.label", "x.part").agg(F.count("*").alias("num"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Counts of equal labels added up, without those that come to nothing."""
    return counts.groupBy(*COUNT_COLUMNS).agg(F.sum("num").alias("num")).where("num != 0")


def patent_statistics(counts: DataFrame) -> DataFrame:
    """The counts as sorted lists of labels, one row per company."""
    parts = F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct(F.col("part").alias("label"), "num"))))
    labels = counts.groupBy("company_id", "kind", "label").agg(F.sum("num").alias("num"), parts.alias("stack"))
    entry = F.when(F.col("label").isNotNull(), F.struct("label", "num", "stack"))

    def of(kind: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, entry)))

    flat = lambda kind: F.transform(of(kind), lambda x: F.struct(x["label"].alias("label"), x["num"].alias("num"))).cast(LABELS)
    return labels.groupBy("company_id").agg(
        F.sum(F.when(F.col("kind") == "all", F.col("num"))).alias("patent_count"),
        flat("type").alias("types"),
        flat("status").alias("statuses"),
        of("publish_year").cast(STACK).alias("publish_years"),
        of("application_year").cast(STACK).alias("application_years"),
    )


class LiveTenders(LiveRecords):
    """Merged tender records and, apart from them, the contents they point to.

    Both are written under the id of the batch that changed them.  Readers see
    a batch once its records are complete, which are written last.
    """

    keys = {"applied": "tender_id", "contents": "tender_id", "records": "tender_id"}

    def __init__(
        self, spark: SparkSession, root: str, tenders: DataFrame, companies: DataFrame, areas: DataFrame, buckets: int = STATE_BUCKETS
    ):
        super().__init__(spark, root, buckets)
        self.companies, self.areas = companies, areas
        nothing = tenders.select("tender_id", F.lit(0).cast("bigint").alias(APPLIED)).where(F.lit(False))
        self.begin({"applied": nothing, **self._results(tenders)})

    def _results(self, tenders: DataFrame) -> dict[str, DataFrame]:
        _, contents = offload_content(tenders, "tender_id", "content", "tender/")
        return {"contents": contents, "records": merge_tenders(tenders, self.companies, self.areas)}

    def process_batch(self, changes: DataFrame, batch_id: int) -> None:
        newer = self.newer_changes(changes, batch_id, "applied")
        if newer.isEmpty():
            return
        self.replace("applied", batch_id, newer, newer.select("tender_id", F.col("change_id").alias(APPLIED)))
        for name, fresh in self._results(newer.where(F.col("op") != DELETE)).items():
            self.replace(name, batch_id, newer, fresh)

    def records(self) -> DataFrame:
        return self.rows("records")

    def contents(self) -> DataFrame:
        return self.rows("contents")
