"""Past versions of a table's rows, built from the stored rows and their change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.times import wall_time_from_seconds
from stakeflow.operators.changes import DELETE, EVENT_ORDER
from stakeflow.operators.merge import image_row, keyed_events


def row_history(
    stored: DataFrame, events: DataFrame, key: str, schema: list[tuple[str, str]], ignored: tuple[str, ...] = ("updated_at",)
) -> DataFrame:
    """One row per key and unbroken span of time in which its data stayed the same.

    Stored rows hold from the beginning (``valid_from`` null); each event then
    replaces or deletes the row of its key from its commit time on.  Of several
    events of a key at one time the last in log order counts.  ``valid_to`` is
    null while a version lasts.  Changes to ``ignored`` columns start no version.

    Events are reduced to one per key and time before they are sorted, and the
    three window steps share one shuffle and one sort.
    """
    data = [(n, t) for n, t in schema if n != key and n not in ignored]
    names = [n for n, _ in data]
    order_type = "struct<ts_ms:bigint,topic:string,kafka_partition:int,kafka_offset:bigint,pos:int>"
    start = stored.select(
        F.col(key), F.struct(*names).alias("_data"), F.lit(None).cast("bigint").alias("_ts"),
        F.from_json(F.lit("{}"), order_type).alias("_order"),
    )
    keyed = keyed_events(events, key, dict(schema)[key])
    later = keyed.select(
        F.col("_key").alias(key), F.when(F.col("op") != DELETE, F.struct(*image_row(data))).alias("_data"),
        F.col("ts_ms").alias("_ts"), F.struct(*EVENT_ORDER).alias("_order"),
    )
    states = start.unionByName(later).groupBy(key, "_ts").agg(F.max_by(F.struct("_data"), "_order")["_data"].alias("_data"))

    in_time = Window.partitionBy(key).orderBy(F.col("_ts").asc_nulls_first())
    changed = states.withColumn("_before", F.lag("_data").over(in_time)).where(~F.col("_data").eqNullSafe(F.col("_before")))
    spans = changed.withColumn("_end", F.lead("_ts").over(in_time)).where(F.col("_data").isNotNull())
    moment = lambda c: wall_time_from_seconds(F.col(c).cast("decimal(20,0)") / 1000)
    return spans.select(
        key, F.row_number().over(in_time).alias("version"),
        moment("_ts").alias("valid_from"), moment("_end").alias("valid_to"), *[F.col("_data")[n].alias(n) for n in names],
    )
