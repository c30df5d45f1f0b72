"""Archive ledger, lag reports and user tags in stream state.  All rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stakeflow.operators.records import carry_forward_tags, user_tags
from stakeflow.sources.tables import SCHEMAS
from stakeflow.streaming.lag import LagReporter, kafka_offsets, log_ends, watch_positions

NOON = 1_704_110_400_000  # 2024-01-01 12:00 UTC in milliseconds
DAY = 86_400_000


def calls(spark, offsets, partition=0):
    """API calls, one a day, at the given offsets."""
    value = lambda n: json.dumps({"orgName": f"org {n}", "requestTimestamp": str(NOON + n % 3 * DAY)})
    rows = [("openapi.record", partition, n, None, value(n), dt.datetime(2024, 1, 1)) for n in offsets]
    return spark.createDataFrame(rows, SCHEMAS["topic_records"])


def test_each_partition_behind_gives_one_alert(spark, scratch):
    log = calls(spark, range(300)).unionByName(calls(spark, range(50), partition=1))
    src = f"{scratch}/log"
    for low in (0, 20, 40):
        log.where(F.col("kafka_offset").between(low, low + 19)).coalesce(1).write.mode("append").parquet(src)
    ends = log_ends(log)
    assert ends == {("openapi.record", 0): 299, ("openapi.record", 1): 49}

    alerts = []
    reporter = LagReporter(alerts.append, ends=lambda: ends)
    spark.streams.addListener(reporter)
    try:
        stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(src)
        query = (
            watch_positions(stream, list(ends)).writeStream.format("noop").queryName("slow")
            .option("checkpointLocation", f"{scratch}/slow").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert reporter.wait_for(query)
    finally:
        spark.streams.removeListener(reporter)
    assert [(a.partition, a.lag > 200) for a in alerts] == [(0, True)]
    assert {(r.partition, r.last_offset, r.lag) for r in reporter.latest.values()} == {(0, 59, 240), (1, 49, 0)}


def test_alerts_return_after_catching_up():
    alerts = []
    reporter = LagReporter(alerts.append)
    part = ("orders", 3)
    for batch, (read, end) in enumerate([(10, 110), (10, 111), (20, 500), (500, 500), (500, 700)]):
        reporter.record("q", batch, {part: read}, {part: end})
    assert [(a.batch, a.lag) for a in alerts] == [(1, 101), (4, 200)]
    # A partition without new records in the batch still falls behind; one never read isn't reported.
    reporter.record("q", 5, {}, {part: 900, ("orders", 4): 5})
    assert [(r.partition, r.lag) for r in reporter.latest.values()] == [(3, 400)]


def test_kafka_reports_name_the_next_offset():
    assert kafka_offsets('{"orders": {"0": 12, "1": 0}, "users": {"0": 5}}') == {("orders", 0): 11, ("orders", 1): -1, ("users", 0): 4}
    assert kafka_offsets(None) == kafka_offsets("null") == {}


ACTIONS = (
    "user_id bigint, action string, sku_id int, order_status int, amount decimal(12,2), event_name string, "
    "created timestamp_ntz, updated timestamp_ntz"
)
