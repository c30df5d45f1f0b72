"""How far running streams are behind their topics."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

POSITIONS = "positions"
Offsets = dict[tuple[str, int], int]


@dataclass(frozen=True)
class PartitionLag:
    """A topic partition after a batch: the last offset read, the last in the log and the
    records between them."""

    query: str
    batch: int
    topic: str
    partition: int
    last_offset: int
    end_offset: int
    lag: int


def log_ends(records: DataFrame) -> Offsets:
    """The last offset of every topic partition of a stored log."""
    ends = records.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("end"))
    return {(r.topic, r.kafka_partition): r.end for r in ends.collect()}


def watch_positions(stream: DataFrame, partitions: list[tuple[str, int]]) -> DataFrame:
    """The stream with the last offset of each partition observed in every batch, for
    logs whose source doesn't report offsets by partition itself."""
    at = lambda topic, part: (F.col("topic") == topic) & (F.col("kafka_partition") == part)
    last = [F.max(F.when(at(*p), F.col("kafka_offset"))).alias(json.dumps(p)) for p in partitions]
    return stream.observe(POSITIONS, *last)


def kafka_offsets(text: str | None) -> Offsets:
    """Last offsets from the report of a Kafka source, which names the next ones."""
    found = json.loads(text or "null") or {}
    return {(topic, int(part)): n - 1 for topic, parts in found.items() for part, n in parts.items()}


class LagReporter(StreamingQueryListener):
    """Keeps the latest lag of every topic partition and calls ``alert`` once when a
    partition falls more than ``threshold`` records behind, and again only after it
    has caught up in between.

    Add it with ``spark.streams.addListener``.  Kafka sources need nothing else; for
    other logs wrap the stream in ``watch_positions`` and pass ``ends``, which returns
    the last offsets of the log.
    """

    def __init__(self, alert: Callable[[PartitionLag], None], threshold: int = 100, ends: Callable[[], Offsets] | None = None):
        self.alert = alert
        self.threshold = threshold
        self.ends = ends
        self.latest: dict[tuple[str, str, int], PartitionLag] = {}
        self._behind: set[tuple[str, str, int]] = set()
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        last, ends = {}, {}
        for source in progress.sources:
            if source.description.startswith("Kafka"):
                last |= kafka_offsets(source.endOffset)
                ends |= kafka_offsets(source.latestOffset)
        seen = progress.observedMetrics.get(POSITIONS)
        if seen is not None and self.ends:
            last |= {tuple(json.loads(p)): n for p, n in seen.asDict().items() if n is not None}
            ends |= self.ends()
        self.record(progress.name or str(progress.id), progress.batchId, last, ends)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def record(self, query: str, batch: int, last: Offsets, ends: Offsets) -> None:
        """Take in the offsets after a batch.  Partitions that it didn't read keep their
        position, but may have fallen further behind."""
        known = {(r.topic, r.partition): r.last_offset for (q, _, _), r in self.latest.items() if q == query}
        for part, end in ends.items():
            read = max(last.get(part, -1), known.get(part, -1))
            if part not in last and part not in known:
                continue
            key = (query, *part)
            row = PartitionLag(query, batch, *part, read, end, max(end - read, 0))
            self.latest[key] = row
            if row.lag <= self.threshold:
                self._behind.discard(key)
            elif key not in self._behind:
                self._behind.add(key)
                self.alert(row)

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> bool:
        """Wait until the last report of a finished query has arrived."""
        with self._change:
            return self._change.wait_for(lambda: str(query.runId) in self._ended, seconds)
