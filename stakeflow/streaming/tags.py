"""User tags kept in the state of a stream: a refresh touches only the users in it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from stakeflow.operators.records import TAG_COLUMNS, tag_times
from stakeflow.streaming.state import VersionStore

TABLE = "user_tags"
TAG_SCHEMA = ", ".join(f"{c} timestamp_ntz" for c in TAG_COLUMNS)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class TagState(StatefulProcessor):
    """The tags of one user.  A refresh replaces the tags that it sets and keeps the others."""

    def init(self, handle) -> None:
        self.stored = handle.getValueState("tags", TAG_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = dict.fromkeys(TAG_COLUMNS)
        for row in rows:
            for tag, best in new.items():
                time = row[tag]
                if time is not None:
                    pick = min if tag == "first_paywall" else max
                    new[tag] = time if best is None else pick(best, time)
        old = self.stored.get() if self.stored.exists() else [None] * len(TAG_COLUMNS)
        tags = tuple(old[i] if new[tag] is None else new[tag] for i, tag in enumerate(TAG_COLUMNS))
        self.stored.update(tags)
        yield Row(user_id=key[0], **dict(zip(TAG_COLUMNS, tags)))

    def close(self) -> None:
        pass


def changed_tags(actions: DataFrame) -> DataFrame:
    """A stream of the tags of every user whose actions set one, after each refresh.
    Actions without a user are left out."""
    times = actions.select("user_id", *[t.alias(c) for c, t in tag_times().items()])
    useful = times.where(F.col("user_id").isNotNull() & F.coalesce(*TAG_COLUMNS).isNotNull())
    return useful.groupBy("user_id").transformWithState(TagState(), f"user_id bigint, {TAG_SCHEMA}", "Update", "None")


def start_user_tag_refresh(
    actions: DataFrame, store: VersionStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Refresh the tags once a minute from all rows that have arrived since, also those
    that piled up while the job was stopped.

    Each refresh writes the users that it changed as a version of its own; a repeated
    one replaces its version.  A store belongs to one checkpoint.
    """
    conf = actions.sparkSession.conf
    before = conf.get(PROVIDER)
    # This kind of state needs RocksDB.  A stream keeps the settings it was started with.
    conf.set(PROVIDER, ROCKSDB)
    try:
        return (
            changed_tags(actions)
            .writeStream.foreachBatch(lambda batch, batch_id: store.write(TABLE, batch_id, batch) and None)
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )
    finally:
        conf.set(PROVIDER, before)


def current_user_tags(store: VersionStore) -> DataFrame:
    """The tag table after the last finished refresh: each user's newest row."""
    rows = store.spark.read.schema(f"user_id bigint, {TAG_SCHEMA}, batch bigint").parquet(f"{store.root}/{TABLE}")
    newest = rows.groupBy("user_id").agg(F.max_by(F.struct(*TAG_COLUMNS), "batch").alias("_tags"))
    return newest.select("user_id", "_tags.*")
