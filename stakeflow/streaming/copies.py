"""Fresh copies of tables from one stream that backfills stored rows and follows their change log.

Stored rows and log records are two kinds of sources of one streaming query, so its
checkpoint holds how far both have come: a stopped backfill goes on where it stood, and
following the log needs no second job.  Stored rows enter as INSERT events older than
any event of the log.  The newest event of a key wins, whichever is read first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.operators import changes as ch
from stakeflow.operators.merge import image_row, keyed_events
from stakeflow.runtime import materialize
from stakeflow.sources.tables import schema_pairs
from stakeflow.streaming.state import GONE, SEQ, VersionStore

EVENT_COLUMNS = [*ch.COORDS, "pos", "table_name", "op", "ts_ms", "before", "after"]


def stored_events(rows: DataFrame, table: str) -> DataFrame:
    """Stored rows, also of a stream, as INSERT events without a place in the log."""
    events = ch.backfill_changes(rows, "", table, [n for n, _ in schema_pairs(table)])
    nowhere = {"topic": "string", "kafka_partition": "int", "kafka_offset": "bigint", "pos": "int", "ts_ms": "bigint"}
    return events.withColumns({n: F.lit(None).cast(t) for n, t in nowhere.items()}).select(*EVENT_COLUMNS)


class TableCopies:
    """Copies of tables with declared schemas, kept below ``root``.

    ``tables`` maps each table to its key column.  A batch writes only the newest
    entry of every key that it changes; a copy is the newest entry of each key over
    all batches.  After every ``merge_every`` batches the entries are merged into one
    version, so that reading does not slow down as the log grows.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, str], merge_every: int = 50):
        self.spark = spark
        self.tables = tables
        self.merge_every = merge_every
        self.store = VersionStore(spark, root)

    def record_position(self, log: DataFrame) -> DataFrame:
        """Store the log's first offset per topic partition that the copies need, once,
        before any row is backfilled; later calls return what was stored."""
        if not self.store.versions("log_position"):
            first = log.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("first_offset"))
            self.store.write("log_position", 0, first)
        return self.store.latest("log_position")

    def start(self, stored: dict[str, DataFrame], log: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Run over streams of the stored rows of each table and of the log's records."""
        if not self.store.versions("log_position"):
            raise RuntimeError("record the log position before the backfill starts")
        # Stored rows never move to another key.
        backfill = [self.typed_entries(stored_events(rows, table), moves=False) for table, rows in stored.items()]
        entries = reduce(DataFrame.unionByName, backfill, self.typed_entries(ch.decode_canal(log)))
        return (
            entries.writeStream.foreachBatch(self.process_entries)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def typed_entries(self, events: DataFrame, moves: bool = True) -> DataFrame:
        """Events as rows of their tables: ``table_name``, the place in the log, whether the row
        is gone, and for each table a column with the row, null for events of other tables.

        Events are typed on the way into a batch, as their images are several times larger.
        """
        of = lambda table: F.col("table_name") == table
        types = {table: dict(schema_pairs(table)) for table in self.tables}
        # As text, since tables may have keys of different types.
        key_of = lambda image: F.coalesce(
            *[F.when(of(t), image[key].try_cast(types[t][key]).cast("string")) for t, key in self.tables.items()]
        )
        keyed = keyed_events(events.where(F.col("table_name").isin(list(self.tables))), key_of, free_old_keys=moves)
        entries = keyed.select(
            "table_name", F.struct(*ch.EVENT_ORDER).alias(SEQ), (F.col("op") == ch.DELETE).alias(GONE), "_key", "after"
        )
        for t, key in self.tables.items():
            others = image_row([c for c in types[t].items() if c[0] != key])
            row = F.when(of(t), F.struct(F.col("_key").try_cast(types[t][key]).alias(key), *others))
            # Unpacked from an array, so that each table gets a short method of its own in the generated
            # code.  One method for all tables would be too long for the JVM to compile.
            entries = entries.select("*", F.explode(F.array(row)).alias(t))
        return entries.drop("_key", "after")

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        """Write the newest entry per key of a batch of events; a repeated batch replaces itself."""
        self.process_entries(self.typed_entries(events), batch_id)

    def process_entries(self, entries: DataFrame, batch_id: int) -> None:
        """``process_batch`` for events that ``typed_entries`` has turned into rows."""
        position, place = self.store.latest("log_position"), F.col(SEQ)
        same = (place["topic"] == position["topic"]) & (place["kafka_partition"] == position["kafka_partition"])
        entries = entries.join(position, same, "left").where(
            place["topic"].isNull() | (place["kafka_offset"] >= F.col("first_offset"))
        )
        entries = materialize(entries.select("table_name", SEQ, GONE, *self.tables))
        for table, key in self.tables.items():
            rows = entries.where(F.col("table_name") == table).select(f"{table}.*", SEQ, GONE)
            self.store.write(table, batch_id, newest(rows, key))
            if (batch_id + 1) % self.merge_every == 0:
                self.store.write(f"{table}-merged", batch_id, newest(self._entries(table, batch_id), key))

    def _entries(self, table: str, last: int | None = None) -> DataFrame:
        """All entries that count: the last merged version and the batches after it."""
        merged = [v for v in self.store.versions(f"{table}-merged") if last is None or v < last]
        since = merged[-1] if merged else -1
        paths = [self.store.path(f"{table}-merged", v) for v in merged[-1:]]
        paths += [self.store.path(table, v) for v in self.store.versions(table) if v > since and (last is None or v <= last)]
        columns = ", ".join(f"{n} {t}" for n, t in schema_pairs(table))
        order = "struct<ts_ms:bigint,topic:string,kafka_partition:int,kafka_offset:bigint,pos:int>"
        schema = f"{columns}, {SEQ} {order}, {GONE} boolean"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def copy(self, table: str) -> DataFrame:
        """The finished rows of one table with all its columns."""
        return newest(self._entries(table), self.tables[table]).where(~F.col(GONE)).drop(SEQ, GONE)


def newest(entries: DataFrame, key: str) -> DataFrame:
    """The entry of each key that comes last in the order of the log."""
    others = [c for c in entries.columns if c != key]
    last = entries.groupBy(key).agg(F.max_by(F.struct(*others), SEQ).alias("_e"))
    return last.select(key, *[F.col("_e")[c].alias(c) for c in others])
